-- One page URL per catalogue film, the id zero-padded to at least 7 digits.
WITH rated AS (SELECT DISTINCT movie_id FROM film_ratings)
SELECT printf('http://www.filmvault.example/title/tt%07d/?ref_=fn_tt_tt_1', l.imdb_id) AS imdbid
FROM films f JOIN film_links l ON l.movie_id = f.movie_id JOIN rated r ON r.movie_id = f.movie_id
