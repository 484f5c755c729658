WITH originals AS (
    SELECT min(record_id) AS first_id, * EXCLUDE (record_id, loaded_at) FROM occurrences GROUP BY ALL
)
SELECT record_id, clean_name, coalesce(seen_at, parts_date::timestamp) AS event_time,
    CASE WHEN seen_at IS NOT NULL THEN 'text' WHEN parts_date IS NOT NULL THEN 'parts' ELSE 'none' END AS date_source,
    CASE WHEN record_id NOT IN (SELECT first_id FROM originals) THEN 'repeat'
        WHEN coalesce(clean_name, '') = '' THEN 'no_name'
        WHEN event_time IS NULL THEN 'no_date'
        WHEN NOT located THEN 'no_position'
        ELSE 'ok'
    END AS verdict
FROM sightings
