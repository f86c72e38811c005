-- Metadata rows that name each catalogue film by its page id, and those with every feature.
WITH links AS (
  SELECT budget, cast_total_facebook_likes AS likes,
         regexp_replace(movie_imdb_link, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '') AS link
  FROM film_metadata
), tails AS (
  SELECT *, CASE WHEN strpos(link, '/tt') > 0 THEN substr(link, strpos(link, '/tt') + 3) END AS tail FROM links
), ids AS (
  SELECT *, CASE WHEN strpos(tail, '/') > 0 AND length(tail) > strpos(tail, '/')
                  AND regexp_full_match(split_part(tail, '/', 1), '[0-9]+')
                 THEN TRY_CAST(split_part(tail, '/', 1) AS BIGINT) END AS page_id
  FROM tails
), films_rated AS (
  SELECT f.movie_id AS movieid, l.imdb_id, s.mean_rating
  FROM films f
  JOIN film_links l ON l.movie_id = f.movie_id
  JOIN (SELECT movie_id, avg(rating) AS mean_rating FROM film_ratings GROUP BY movie_id) s ON s.movie_id = f.movie_id
), counted AS (
  SELECT c.movieid, count(i.page_id) AS n_metadata,
         count(i.page_id) FILTER (WHERE c.mean_rating IS NOT NULL AND i.budget IS NOT NULL AND i.likes IS NOT NULL) AS n_usable
  FROM films_rated c LEFT JOIN ids i ON i.page_id = c.imdb_id
  GROUP BY c.movieid
)
SELECT movieid, n_metadata, n_usable,
       CASE WHEN n_metadata = 0 THEN 'no_metadata' WHEN n_usable = 0 THEN 'incomplete' ELSE 'usable' END AS status
FROM counted
