-- Null, blank and padded values per text column of the training metadata.
SELECT 'movie_title' AS column_name, count(*) FILTER (WHERE movie_title IS NULL) AS n_null,
       count(*) FILTER (WHERE movie_title IS NOT NULL AND regexp_replace(movie_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE movie_title IS NOT NULL AND regexp_replace(movie_title, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> movie_title) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'color' AS column_name, count(*) FILTER (WHERE color IS NULL) AS n_null,
       count(*) FILTER (WHERE color IS NOT NULL AND regexp_replace(color, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE color IS NOT NULL AND regexp_replace(color, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> color) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'director_name' AS column_name, count(*) FILTER (WHERE director_name IS NULL) AS n_null,
       count(*) FILTER (WHERE director_name IS NOT NULL AND regexp_replace(director_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE director_name IS NOT NULL AND regexp_replace(director_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> director_name) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'actor_1_name' AS column_name, count(*) FILTER (WHERE actor_1_name IS NULL) AS n_null,
       count(*) FILTER (WHERE actor_1_name IS NOT NULL AND regexp_replace(actor_1_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE actor_1_name IS NOT NULL AND regexp_replace(actor_1_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> actor_1_name) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'actor_2_name' AS column_name, count(*) FILTER (WHERE actor_2_name IS NULL) AS n_null,
       count(*) FILTER (WHERE actor_2_name IS NOT NULL AND regexp_replace(actor_2_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE actor_2_name IS NOT NULL AND regexp_replace(actor_2_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> actor_2_name) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'actor_3_name' AS column_name, count(*) FILTER (WHERE actor_3_name IS NULL) AS n_null,
       count(*) FILTER (WHERE actor_3_name IS NOT NULL AND regexp_replace(actor_3_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE actor_3_name IS NOT NULL AND regexp_replace(actor_3_name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> actor_3_name) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'genres' AS column_name, count(*) FILTER (WHERE genres IS NULL) AS n_null,
       count(*) FILTER (WHERE genres IS NOT NULL AND regexp_replace(genres, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE genres IS NOT NULL AND regexp_replace(genres, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> genres) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'plot_keywords' AS column_name, count(*) FILTER (WHERE plot_keywords IS NULL) AS n_null,
       count(*) FILTER (WHERE plot_keywords IS NOT NULL AND regexp_replace(plot_keywords, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE plot_keywords IS NOT NULL AND regexp_replace(plot_keywords, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> plot_keywords) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'movie_imdb_link' AS column_name, count(*) FILTER (WHERE movie_imdb_link IS NULL) AS n_null,
       count(*) FILTER (WHERE movie_imdb_link IS NOT NULL AND regexp_replace(movie_imdb_link, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE movie_imdb_link IS NOT NULL AND regexp_replace(movie_imdb_link, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> movie_imdb_link) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'language' AS column_name, count(*) FILTER (WHERE language IS NULL) AS n_null,
       count(*) FILTER (WHERE language IS NOT NULL AND regexp_replace(language, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE language IS NOT NULL AND regexp_replace(language, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> language) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE country IS NULL) AS n_null,
       count(*) FILTER (WHERE country IS NOT NULL AND regexp_replace(country, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE country IS NOT NULL AND regexp_replace(country, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> country) AS n_padded
FROM film_metadata
UNION ALL
SELECT 'content_rating' AS column_name, count(*) FILTER (WHERE content_rating IS NULL) AS n_null,
       count(*) FILTER (WHERE content_rating IS NOT NULL AND regexp_replace(content_rating, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS n_blank,
       count(*) FILTER (WHERE content_rating IS NOT NULL AND regexp_replace(content_rating, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> content_rating) AS n_padded
FROM film_metadata
