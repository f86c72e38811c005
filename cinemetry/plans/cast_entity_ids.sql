-- Credits per person id over cast members and directors.
WITH cast_ids AS (SELECT regexp_extract(m.actor_link, 'nm[0-9]{7,}') AS person_id FROM (SELECT unnest(cast_info) AS m FROM scraped_films)),
director_ids AS (SELECT regexp_extract(director_info.director_link, 'nm[0-9]{7,}') AS person_id FROM scraped_films WHERE director_info IS NOT NULL),
ids AS (SELECT person_id, 1 AS c, 0 AS d FROM cast_ids UNION ALL SELECT person_id, 0, 1 FROM director_ids)
SELECT person_id, CAST(sum(c) AS BIGINT) AS n_cast, CAST(sum(d) AS BIGINT) AS n_director FROM ids
WHERE person_id IS NOT NULL AND person_id <> '' GROUP BY person_id
