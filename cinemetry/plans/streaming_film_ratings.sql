-- Per-film row and rating counts, mean and star class over the whole rating table.
SELECT movie_id AS movieid, count(*) AS n_rows, count(rating) AS n_ratings,
       avg(rating) AS mean_rating, CAST(round(avg(rating)) AS INTEGER) AS rating
FROM film_ratings
GROUP BY movie_id
