SELECT reserve_id, s.scientific_name, aus_status, nsw_status, count(*) AS sightings,
    count(*) FILTER (seen_on >= DATE '2026-02-28') AS recent_sightings, min(seen_on) AS first_date,
    max(seen_on) AS last_date, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM reserve_sightings JOIN species_statuses s ON s.scientific_name = clean_name
GROUP BY ALL
