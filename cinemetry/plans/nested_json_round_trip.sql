-- A lossless round trip gives back the scraped records unchanged.
SELECT * FROM scraped_films
