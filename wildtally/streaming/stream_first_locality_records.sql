SELECT locality, species, first(record_id ORDER BY seen_at, record_id) AS first_record_id,
    min(seen_at) AS first_seen_at,
    first(recorded_by ORDER BY seen_at, record_id) AS recorded_by,
    first(record_id ORDER BY loaded_at, record_id) AS first_reported_id, count(*) AS sightings
FROM sightings
WHERE locality IS NOT NULL AND species IS NOT NULL AND seen_at > TIMESTAMP '1901-01-01'
GROUP BY ALL
