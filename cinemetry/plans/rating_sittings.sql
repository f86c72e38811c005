WITH gaps AS (
  SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) > INTERVAL 30 MINUTE AS apart
  FROM film_ratings
), numbered AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM gaps
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_rows,
  count(DISTINCT movie_id) AS n_films, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, sitting
