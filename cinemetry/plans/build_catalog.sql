-- Rated catalogue: linked, rated films with the rounded mean (halves away from zero).
WITH sums AS (SELECT movie_id, avg(rating) AS mean_rating FROM film_ratings GROUP BY movie_id)
SELECT f.movie_id AS movieid, f.title, f.genres, CAST(l.imdb_id AS VARCHAR) AS imdbid,
       CAST(round(s.mean_rating) AS INTEGER) AS rating
FROM films f
JOIN film_links l ON l.movie_id = f.movie_id
JOIN sums s ON s.movie_id = f.movie_id
