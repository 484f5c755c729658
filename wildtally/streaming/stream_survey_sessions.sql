WITH timed AS (
    SELECT recorded_by, locality, species, seen_at,
        seen_at - lag(seen_at) OVER (PARTITION BY recorded_by, locality ORDER BY seen_at) > INTERVAL 30 MINUTE
            AS after_pause
    FROM sightings
    WHERE seen_at IS NOT NULL AND event_date LIKE '%T%' AND recorded_by IS NOT NULL AND locality IS NOT NULL
)
SELECT recorded_by, locality, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS sightings,
    count(DISTINCT species) AS species_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY recorded_by, locality ORDER BY seen_at) AS session_no
      FROM timed)
GROUP BY recorded_by, locality, session_no
