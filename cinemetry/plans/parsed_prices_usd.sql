-- Prices in whole dollars; amounts starting with a known code are converted.
WITH fx AS (SELECT code, arg_max(rate, line_no) AS rate FROM fx_rates GROUP BY code),
s AS (SELECT movie_imdb_link, regexp_replace(CASE WHEN len(budget) > 0 THEN budget[1] END, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS budget_s, regexp_replace(CASE WHEN len(gross) > 0 THEN gross[1] END, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS gross_s FROM scraped_films),
p AS (SELECT *, regexp_replace(budget_s, '[ ,]', '', 'g') AS budget_packed, regexp_replace(gross_s, '[ ,]', '', 'g') AS gross_packed FROM s)
SELECT p.movie_imdb_link,
  CASE WHEN p.budget_s IS NULL THEN NULL WHEN p.budget_packed = '' THEN 0
    WHEN budget_fx.rate IS NOT NULL THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(p.budget_packed, '[^0-9]', '', 'g') AS BIGINT) * budget_fx.rate) AS BIGINT)
    ELSE TRY_CAST(regexp_replace(p.budget_packed, '[^0-9]', '', 'g') AS BIGINT) END AS budget,
  CASE WHEN p.gross_s IS NULL THEN NULL WHEN p.gross_packed = '' THEN 0
    WHEN gross_fx.rate IS NOT NULL THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(p.gross_packed, '[^0-9]', '', 'g') AS BIGINT) * gross_fx.rate) AS BIGINT)
    ELSE TRY_CAST(regexp_replace(p.gross_packed, '[^0-9]', '', 'g') AS BIGINT) END AS gross
FROM p
LEFT JOIN fx budget_fx ON length(p.budget_s) > 3 AND budget_fx.code = substr(p.budget_packed, 1, 3)
LEFT JOIN fx gross_fx ON length(p.gross_s) > 3 AND gross_fx.code = substr(p.gross_packed, 1, 3)
