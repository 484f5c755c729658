SELECT if(taxon_class = 'Mammalia', 'Mammalia – ' || mammal_group, taxon_class) AS class_display,
    vernacular_name AS common_name, name_deleted AS scientific_name,
    count(*) AS num_observations, max(seen_on)::text AS most_recent_date
FROM sightings
WHERE name_deleted IN (SELECT taxon_name FROM species_lists WHERE list_name = 'watch')
    AND taxon_class IS NOT NULL AND vernacular_name IS NOT NULL
GROUP BY ALL
