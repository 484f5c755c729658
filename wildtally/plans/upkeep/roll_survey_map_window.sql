WITH membership AS (
    SELECT * EXCLUDE (loaded_at), event_date >= '2026-02-28' AS in_new,
        bool_or(loaded_at < TIMESTAMP '2026-08-01' AND event_date >= '2026-01-31') AS in_old
    FROM mappable
    GROUP BY ALL
)
SELECT event_date::date AS map_date, count(*) FILTER (in_old AND in_new) AS rows_kept,
    count(*) FILTER (NOT in_old) AS rows_added, count(*) FILTER (NOT in_new) AS rows_expired
FROM membership
WHERE in_old OR in_new
GROUP BY ALL
