-- Titles with every character above U+007F removed.
SELECT movie_id, regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS ascii_title FROM films
