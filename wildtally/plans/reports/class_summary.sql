WITH classes AS (
    SELECT class_label AS class_display, count(scientific_name) AS num_observations,
        count(DISTINCT scientific_name) AS num_species
    FROM sightings
    WHERE taxon_class IS NOT NULL AND NOT exotic_mammal
    GROUP BY ALL
),
descriptions(class_display, description) AS (
    VALUES ('Actinopterygii', 'fish'), ('Amphibia', 'frogs'), ('Arachnida', 'spiders'), ('Aves', 'birds'),
        ('Equisetopsida', 'plants'), ('Insecta', 'insects'), ('Lecanoromycetes', 'fungi'),
        ('Mammalia_Chiroptera', 'bats'), ('Mammalia_Monotremata', 'echidnas'), ('Mammalia_other', 'other mammals'),
        ('Reptilia', 'lizards / reptiles')
)
SELECT classes.*, coalesce(description, '') AS class_description
FROM classes LEFT JOIN descriptions USING (class_display)
UNION ALL
SELECT 'Grand Total', coalesce(sum(num_observations), 0)::bigint, coalesce(sum(num_species), 0)::bigint, '' FROM classes
