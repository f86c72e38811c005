-- Rating counts and mean per genre string of the film list.
SELECT f.genres, count(DISTINCT r.movie_id) AS n_films, count(r.rating) AS n_ratings,
       avg(r.rating) AS mean_rating
FROM film_ratings r JOIN films f ON f.movie_id = r.movie_id
GROUP BY f.genres
