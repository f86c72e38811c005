-- Sum of parsed cast like counts; an empty cast gives 0, a null cast null.
SELECT movie_imdb_link, CASE WHEN cast_info IS NULL THEN NULL
  ELSE CAST(coalesce(list_sum(list_transform(cast_info, lambda m: CASE WHEN m.actor_facebook_likes IS NULL OR m.actor_facebook_likes = '' THEN 0 WHEN regexp_full_match(m.actor_facebook_likes, '[0-9]+K') THEN coalesce(TRY_CAST(TRY_CAST(substr(m.actor_facebook_likes, 1, length(m.actor_facebook_likes) - 1) AS INTEGER) * 1000 AS INTEGER), 0) WHEN regexp_full_match(m.actor_facebook_likes, '[0-9]+') THEN coalesce(TRY_CAST(m.actor_facebook_likes AS INTEGER), 0) ELSE 0 END)), 0) AS INTEGER) END
  AS cast_total_facebook_likes
FROM scraped_films
