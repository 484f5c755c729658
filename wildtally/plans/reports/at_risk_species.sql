WITH labelled AS (
    SELECT *,
        concat_ws('; ', if(habitat ILIKE '%burrow%', 'burrow', NULL), if(habitat ILIKE '%hollow%', 'tree hollow', NULL))
            AS shelter
    FROM sightings
),
per_name AS (
    SELECT clean_name,
        arg_min(taxon_class, record_id) AS first_class, arg_min(taxon_order, record_id) AS first_order,
        arg_min(vernacular_name, record_id) AS first_common_name,
        count(*) AS n, max(seen_on) AS latest, bool_or(flagged) AS any_flagged,
        string_agg(DISTINCT shelter, '; ' ORDER BY shelter) FILTER (shelter <> '') AS shelters,
        avg(if(isnan(latitude), NULL, latitude)) AS latitude, avg(if(isnan(longitude), NULL, longitude)) AS longitude
    FROM labelled
    GROUP BY ALL
)
SELECT coalesce(first_class, '') AS taxon_class, coalesce(first_order, '') AS taxon_order,
    coalesce(clean_name, '') AS scientific_name, coalesce(first_common_name, '') AS vernacular_name,
    n AS number_of_observations, latest::text AS most_recent_observation,
    coalesce(s.aus_status, '') AS aus_status, coalesce(s.nsw_status, '') AS nsw_status,
    if(any_flagged, 'Yes', 'No') AS sensitive_generalised_gps, coalesce(shelters, '') AS habitat_flag,
    concat_ws('; ',
        if(s.aus_status IN ('Endangered', 'Vulnerable'), 'Aus: ' || s.aus_status, NULL),
        if(s.nsw_status IN ('Endangered', 'Vulnerable'), 'NSW: ' || s.nsw_status, NULL),
        if(any_flagged, 'Sensitive (generalised GPS)', NULL),
        'Habitat: ' || shelters) AS at_risk_status,
    latitude, longitude
FROM per_name LEFT JOIN species_statuses s ON s.scientific_name = clean_name
WHERE at_risk_status <> ''
