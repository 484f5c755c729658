SELECT record_id, revision_id, revised_at, if(change_type = 'delete', 'withdrawn', origin) AS outcome,
    kept.scientific_name, kept.event_date, kept.latitude, kept.longitude
FROM (SELECT *, if(change_type = 'delete', NULL, deciding_revisions) AS kept FROM deciding_revisions)
