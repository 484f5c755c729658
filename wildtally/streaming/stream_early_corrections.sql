SELECT revision_id, record_id, if(change_type = 'delete', 'withdrawn', 'renamed') AS correction,
    s.scientific_name AS old_name, if(change_type = 'delete', NULL, r.scientific_name) AS new_name,
    (epoch_us(revised_at) - epoch_us(loaded_at)) // 1000000 AS delay_seconds
FROM revisions r JOIN sightings s USING (record_id)
WHERE revised_at BETWEEN loaded_at AND loaded_at + INTERVAL 30 DAY
    AND (change_type = 'delete' OR r.scientific_name IS DISTINCT FROM s.scientific_name)
