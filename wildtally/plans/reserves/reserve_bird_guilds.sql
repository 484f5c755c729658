WITH traits AS (
    SELECT * FROM bird_traits QUALIFY bird_species_id = max(bird_species_id) OVER (PARTITION BY latin_name)
)
SELECT reserve_id, coalesce(primary_diet, 'Unknown') AS primary_diet, count(*) AS sightings,
    count(DISTINCT species) AS species_count,
    count(DISTINCT species) FILTER (species IN (SELECT latin_name FROM bird_nests WHERE nest_type_cv = 1))
        AS cavity_species,
    avg(average_mass_g) FILTER (average_mass_g > 0 AND NOT isnan(average_mass_g)) AS mean_mass_g
FROM reserve_sightings LEFT JOIN traits ON latin_name = species
WHERE taxon_class = 'Aves' AND species IS NOT NULL
GROUP BY 1, 2
