SELECT user_id, movie_id, rating, rated_at,
  count(rating) OVER film AS film_n_before, avg(rating) OVER film AS film_mean_before,
  count(rating) OVER rater AS user_n_before, avg(rating) OVER rater AS user_mean_before
FROM film_ratings
WINDOW
  film AS (PARTITION BY movie_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  rater AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
