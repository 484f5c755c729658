SELECT DISTINCT reserve_id, species, seen_on AS sighting_date, aus_status, nsw_status
FROM reserve_sightings JOIN species_statuses s ON s.scientific_name = species
WHERE seen_on >= DATE '2026-02-28'
