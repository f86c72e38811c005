-- Director name and parsed like count; both null without a director record.
SELECT movie_imdb_link, CASE WHEN director_info IS NOT NULL THEN director_info.director_name END AS director_name,
  CASE WHEN director_info IS NOT NULL THEN CASE WHEN director_info.director_facebook_likes IS NULL OR director_info.director_facebook_likes = '' THEN 0 WHEN regexp_full_match(director_info.director_facebook_likes, '[0-9]+K') THEN coalesce(TRY_CAST(TRY_CAST(substr(director_info.director_facebook_likes, 1, length(director_info.director_facebook_likes) - 1) AS INTEGER) * 1000 AS INTEGER), 0) WHEN regexp_full_match(director_info.director_facebook_likes, '[0-9]+') THEN coalesce(TRY_CAST(director_info.director_facebook_likes AS INTEGER), 0) ELSE 0 END END AS director_facebook_likes
FROM scraped_films
