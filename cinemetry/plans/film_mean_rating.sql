-- Mean of each film's non-null ratings and their count.
SELECT movie_id AS movieid, avg(rating) AS rating, count(rating) AS n_ratings
FROM film_ratings
GROUP BY movie_id
