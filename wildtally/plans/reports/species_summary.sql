SELECT class_label AS class_display, taxon_order, name_spaced AS scientific_name_clean, vernacular_name,
    if(name_spaced IN (SELECT taxon_name FROM species_lists WHERE list_name = 'introduced_species'), 'Introduced',
        'Native')
        AS native_status,
    count(*) AS num_observations, max(coalesce(seen_on, parts_date))::text AS most_recent_date
FROM sightings
WHERE taxon_class IS NOT NULL AND taxon_order IS NOT NULL AND scientific_name IS NOT NULL
    AND vernacular_name IS NOT NULL
GROUP BY 1, 2, 3, 4
