-- Film count and mean score per stripped director over distinct metadata rows.
WITH d AS (SELECT DISTINCT * FROM film_metadata)
SELECT coalesce(regexp_replace(director_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS director_name,
       count(*) AS n_films, avg(imdb_score) AS mean_imdb_score
FROM d
GROUP BY 1
