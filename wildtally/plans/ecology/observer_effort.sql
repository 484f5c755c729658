WITH credits AS (
    SELECT DISTINCT record_id, species, locality, seen_on,
        lower(regexp_replace(piece, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS observer
    FROM (SELECT *, unnest(string_split(recorded_by, '|')) AS piece FROM sightings)
    WHERE observer <> ''
)
SELECT a.observer, count(DISTINCT record_id) AS sightings, count(DISTINCT a.species) AS species_count,
    count(DISTINCT a.locality) AS locality_count, count(DISTINCT b.observer) - 1 AS companions,
    count(DISTINCT a.seen_on) AS field_days, min(a.seen_on) AS first_date, max(a.seen_on) AS last_date
FROM credits a JOIN credits b USING (record_id)
GROUP BY ALL
