WITH states AS (
    SELECT record_id, 0 AS phase, loaded_at AS valid_from, 0 AS revision_id, scientific_name, false AS withdrawn
    FROM sightings SEMI JOIN occurrence_revisions USING (record_id)
    UNION ALL
    SELECT record_id, 1, revised_at, revision_id, if(change_type = 'delete', NULL, scientific_name),
        change_type = 'delete'
    FROM revisions
),
changes AS (
    SELECT * FROM states
    QUALIFY (withdrawn, scientific_name) IS DISTINCT FROM
        lag((withdrawn, scientific_name)) OVER (PARTITION BY record_id ORDER BY phase, valid_from, revision_id)
)
SELECT record_id, (row_number() OVER in_order)::int AS version_no, scientific_name, withdrawn, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY record_id ORDER BY phase, valid_from, revision_id)
