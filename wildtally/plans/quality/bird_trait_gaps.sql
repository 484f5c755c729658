WITH spellings AS (
    SELECT name, lower(trim(regexp_replace(regexp_replace(name, '[\s\pZ]*\([^)]*\)', '', 'g'), '[\s\pZ]+', ' ', 'g')))
        AS loose_name
    FROM (SELECT species AS name FROM occurrences UNION SELECT latin_name FROM bird_traits)
),
birds AS (
    SELECT species, count(*) AS sightings, (SELECT count(*) FROM bird_traits WHERE latin_name = species) AS trait_rows,
        (SELECT min(latin_name) FROM spellings a JOIN spellings b USING (loose_name)
         JOIN bird_traits ON latin_name = b.name WHERE a.name = species) AS closest
    FROM occurrences
    WHERE taxon_class = 'Aves' AND species IS NOT NULL
    GROUP BY species
)
SELECT species, sightings, trait_rows,
    CASE WHEN trait_rows > 1 THEN 'repeated' WHEN closest IS NULL THEN 'absent' ELSE 'spelt_differently' END AS problem,
    if(trait_rows = 0, closest, NULL) AS suggested_name
FROM birds
WHERE trait_rows <> 1
