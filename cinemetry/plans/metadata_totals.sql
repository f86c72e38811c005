WITH cleaned AS (
  SELECT coalesce(regexp_replace(country, '^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS country,
    coalesce(regexp_replace(language, '^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '') AS language,
    coalesce(title_year, 2001) AS title_year, imdb_score
  FROM (SELECT DISTINCT * FROM film_metadata)
)
SELECT country, language, title_year, count(*) AS n_films, avg(imdb_score) AS mean_imdb_score
FROM cleaned GROUP BY CUBE (country, language, title_year)
