SELECT scientific_name, vernacular_name, taxon_class, taxon_order, taxon_family, seen_on::text AS event_date
FROM sightings
WHERE fits_timeline
QUALIFY count(*) OVER (PARTITION BY scientific_name) >= 2
