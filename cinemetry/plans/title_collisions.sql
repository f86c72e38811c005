-- Stripped titles shared by several metadata rows, with their distinct-row counts.
WITH per_row AS (SELECT *, count(*) AS _n FROM film_metadata GROUP BY ALL)
SELECT regexp_replace(movie_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS movie_title,
       CAST(sum(_n) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM per_row
GROUP BY 1
HAVING sum(_n) > 1
