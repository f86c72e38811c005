-- Catalogue films per star class.
WITH sums AS (SELECT movie_id, avg(rating) AS mean_rating FROM film_ratings GROUP BY movie_id),
catalog AS (
  SELECT CAST(round(s.mean_rating) AS INTEGER) AS rating
  FROM films f JOIN film_links l ON l.movie_id = f.movie_id JOIN sums s ON s.movie_id = f.movie_id
)
SELECT rating, count(*) AS n_films FROM catalog GROUP BY rating
