WITH birds AS (
    SELECT species AS scientific_name, first(vernacular_name ORDER BY n DESC, vernacular_name) AS common_name,
        max(latest)::text AS most_recent_date
    FROM (
        SELECT species, vernacular_name, count(vernacular_name) AS n, max(seen_on) AS latest
        FROM sightings
        WHERE taxon_class = 'Aves' AND species IS NOT NULL AND seen_at > TIMESTAMP '1901-01-01'
        GROUP BY ALL
    )
    GROUP BY ALL
),
nests AS (
    SELECT latin_name,
        list_where(
            ['Burrow', 'Cup / bowl', 'Crevice', 'Cavity (tree)', 'Dome / oven', 'Half cup / shallow', 'No nest',
             'Other bird''s nest', 'Platform', 'Pendant / bag / purse', 'Saucer', 'Scrape', 'Sphere / globular',
                 'Mound'],
            [used IS NOT DISTINCT FROM 1 FOR used IN type_indicators]) AS kinds,
        list_where(
            ['Bamboo', 'Building', 'Stump', 'Ground', 'Cactus', 'Nest', 'Pole', 'Rock', 'Shrub / bush / vine', 'Tree',
             'Water', 'Grass'],
            [used IS NOT DISTINCT FROM 1 FOR used IN site_indicators]) AS sites
    FROM (SELECT latin_name, [*COLUMNS('nest_type_')] AS type_indicators, [*COLUMNS('nest_sbs_')] AS site_indicators
          FROM bird_nests)
)
SELECT birds.*, iucn_status, average_mass_g, primary_habitat, primary_diet, migratory,
    nullif(array_to_string(kinds, ', '), '') AS nest_type, nullif(array_to_string(sites, ', '), '') AS nest_site
FROM birds
LEFT JOIN bird_traits ON bird_traits.latin_name = scientific_name
LEFT JOIN nests ON nests.latin_name = scientific_name
