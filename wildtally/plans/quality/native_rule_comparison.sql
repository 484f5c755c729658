WITH judged AS (
    SELECT scientific_name, exotic_mammal AS by_order,
        EXISTS (FROM species_lists WHERE list_name = 'introduced_species' AND taxon_name = name_spaced) AS by_species,
        EXISTS (FROM species_lists WHERE list_name = 'introduced_genera' AND taxon_name = genus) AS by_genus,
        establishment_means IS NOT DISTINCT FROM 'introduced' AS by_means
    FROM sightings
)
SELECT by_order, by_species, by_genus, by_means, sum(n)::bigint AS sightings, count(scientific_name) AS distinct_names,
    first(scientific_name ORDER BY scientific_name IS NULL, n DESC, scientific_name) AS commonest_name
FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL)
GROUP BY ALL
