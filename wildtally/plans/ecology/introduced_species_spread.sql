WITH occupied AS MATERIALIZED (
    SELECT DISTINCT species, survey_year, floor(longitude * 10) AS x, floor(latitude * 10) AS y
    FROM sightings
    WHERE located AND survey_year BETWEEN 1970 AND 2026
        AND species IN (SELECT taxon_name FROM species_lists WHERE list_name = 'introduced_species')
),
reach AS (
    SELECT *, coalesce((SELECT min(greatest(abs(a.x - b.x), abs(a.y - b.y))) FROM occupied b
                        WHERE b.species = a.species AND b.survey_year < a.survey_year), 'inf') AS steps
    FROM occupied a
)
SELECT species, survey_year, count(*) AS cells_occupied, count(*) FILTER (steps > 0) AS new_cells,
    count(*) FILTER (steps > 1) AS jump_cells,
    sum(new_cells) OVER (PARTITION BY species ORDER BY survey_year)::bigint AS cells_so_far
FROM reach
GROUP BY species, survey_year
