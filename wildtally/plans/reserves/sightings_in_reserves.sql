SELECT record_id, reserve_id, reserve_name, scientific_name
FROM occurrences LEFT JOIN containment USING (record_id) LEFT JOIN reserves USING (reserve_id)
