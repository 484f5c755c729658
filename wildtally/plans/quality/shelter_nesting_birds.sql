WITH birds AS (
    SELECT species, count(*) AS sightings, count(*) FILTER (habitat ILIKE '%burrow%') AS burrow_notes,
        count(*) FILTER (habitat ILIKE '%hollow%') AS hollow_notes,
        EXISTS (FROM bird_nests WHERE latin_name = species AND nest_type_bu = 1) AS nests_in_burrows,
        EXISTS (FROM bird_nests WHERE latin_name = species AND nest_type_cv = 1) AS nests_in_hollows,
        species IN (SELECT scientific_name FROM species_statuses) AS threatened
    FROM occurrences
    WHERE taxon_class = 'Aves'
    GROUP BY species
)
SELECT *, (nests_in_burrows AND burrow_notes = 0) OR (nests_in_hollows AND hollow_notes = 0) AS missed_by_notes
FROM birds
WHERE nests_in_burrows OR nests_in_hollows
