-- Parsed like count of each scraped film.
SELECT movie_imdb_link, CASE WHEN num_facebook_like IS NULL OR num_facebook_like = '' THEN 0 WHEN regexp_full_match(num_facebook_like, '[0-9]+K') THEN coalesce(TRY_CAST(TRY_CAST(substr(num_facebook_like, 1, length(num_facebook_like) - 1) AS INTEGER) * 1000 AS INTEGER), 0) WHEN regexp_full_match(num_facebook_like, '[0-9]+') THEN coalesce(TRY_CAST(num_facebook_like AS INTEGER), 0) ELSE 0 END AS movie_facebook_likes FROM scraped_films
