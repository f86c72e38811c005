-- The three most-liked cast members; equal likes keep list order.
WITH t AS (SELECT movie_imdb_link, list_sort(list_transform(cast_info, lambda m, i: {'neg': -(CASE WHEN m.actor_facebook_likes IS NULL OR m.actor_facebook_likes = '' THEN 0 WHEN regexp_full_match(m.actor_facebook_likes, '[0-9]+K') THEN coalesce(TRY_CAST(TRY_CAST(substr(m.actor_facebook_likes, 1, length(m.actor_facebook_likes) - 1) AS INTEGER) * 1000 AS INTEGER), 0) WHEN regexp_full_match(m.actor_facebook_likes, '[0-9]+') THEN coalesce(TRY_CAST(m.actor_facebook_likes AS INTEGER), 0) ELSE 0 END), 'pos': i, 'name': m.actor_name, 'likes': CASE WHEN m.actor_facebook_likes IS NULL OR m.actor_facebook_likes = '' THEN 0 WHEN regexp_full_match(m.actor_facebook_likes, '[0-9]+K') THEN coalesce(TRY_CAST(TRY_CAST(substr(m.actor_facebook_likes, 1, length(m.actor_facebook_likes) - 1) AS INTEGER) * 1000 AS INTEGER), 0) WHEN regexp_full_match(m.actor_facebook_likes, '[0-9]+') THEN coalesce(TRY_CAST(m.actor_facebook_likes AS INTEGER), 0) ELSE 0 END})) AS c FROM scraped_films)
SELECT movie_imdb_link,
  CASE WHEN len(c) >= 1 THEN c[1].name END AS actor_1_name, CASE WHEN len(c) >= 1 THEN c[1].likes END AS actor_1_facebook_likes,
  CASE WHEN len(c) >= 2 THEN c[2].name END AS actor_2_name, CASE WHEN len(c) >= 2 THEN c[2].likes END AS actor_2_facebook_likes,
  CASE WHEN len(c) >= 3 THEN c[3].name END AS actor_3_name, CASE WHEN len(c) >= 3 THEN c[3].likes END AS actor_3_facebook_likes
FROM t
