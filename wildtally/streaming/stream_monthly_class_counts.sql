SELECT month_start, taxon_class, count(*) AS sightings, count(DISTINCT species) AS species_count,
    count(*) FILTER (loaded_at >= month_start + INTERVAL 1 MONTH + INTERVAL 30 DAY) AS late_sightings,
    max(loaded_at) AS last_loaded_at
FROM (SELECT *, date_trunc('month', seen_on)::date AS month_start FROM sightings)
WHERE seen_at IS NOT NULL AND taxon_class IS NOT NULL
GROUP BY ALL
