-- Scraped records that cannot be flattened, with the first reason.
WITH r AS (SELECT movie_imdb_link, CASE WHEN movie_title IS NULL THEN 'no_title'
  WHEN CASE WHEN regexp_full_match(regexp_replace(CASE WHEN len(imdb_score) > 0 THEN imdb_score[1] END, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(CASE WHEN len(imdb_score) > 0 THEN imdb_score[1] END, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END IS NULL THEN 'no_score'
  WHEN num_voted_users IS NULL THEN 'no_votes' WHEN cast_info IS NULL THEN 'no_cast' END AS reason FROM scraped_films)
SELECT movie_imdb_link, reason FROM r WHERE reason IS NOT NULL
