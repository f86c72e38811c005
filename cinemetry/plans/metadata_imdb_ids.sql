-- Digits between the first '/tt' and the next '/', when something follows that '/'.
WITH t AS (
  SELECT movie_title, movie_imdb_link,
         CASE WHEN strpos(movie_imdb_link, '/tt') > 0
              THEN substr(movie_imdb_link, strpos(movie_imdb_link, '/tt') + 3) END AS tail
  FROM film_metadata
)
SELECT movie_title, movie_imdb_link,
       CASE WHEN strpos(tail, '/') > 0 AND length(tail) > strpos(tail, '/')
             AND regexp_full_match(split_part(tail, '/', 1), '[0-9]+')
            THEN TRY_CAST(split_part(tail, '/', 1) AS BIGINT) END AS imdb_id
FROM t
