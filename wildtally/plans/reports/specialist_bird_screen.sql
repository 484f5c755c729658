SELECT bird_species_id, common_name, latin_name AS scientific_name, taxon_order, taxon_family, primary_habitat,
    primary_diet, esi, average_mass_g, realms,
        (SELECT count(*) FROM occurrences WHERE species = latin_name) AS sightings
FROM bird_traits
WHERE esi = 2 AND latin_name IN (SELECT taxon_name FROM species_lists WHERE list_name = 'regional_checklist')
