SELECT record_id, revision_id, origin, scientific_name, vernacular_name, event_date, latitude, longitude
FROM deciding_revisions
WHERE change_type <> 'delete'
UNION ALL
SELECT record_id, NULL, 'unchanged', scientific_name, vernacular_name, event_date, latitude, longitude
FROM occurrences ANTI JOIN occurrence_revisions USING (record_id)
