WITH states AS (
    SELECT species, seen_on, true AS earlier, record_id NOT IN (SELECT record_id FROM occurrence_revisions) AS later
    FROM sightings
    UNION ALL
    SELECT species, seen_at::date, false, true
    FROM deciding_revisions LEFT JOIN event_times USING (event_date)
    WHERE change_type <> 'delete'
)
SELECT species, count(*) FILTER (earlier) AS sightings_before, count(*) FILTER (later) AS sightings_after,
    max(seen_on) FILTER (earlier) AS last_date_before, max(seen_on) FILTER (later) AS last_date_after
FROM states
WHERE species IS NOT NULL
GROUP BY ALL
