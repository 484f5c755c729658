WITH seen AS (
    SELECT reserve_id, species, survey_year, min(survey_year) OVER (PARTITION BY reserve_id, species) AS debut
    FROM reserve_sightings
    WHERE species IS NOT NULL AND survey_year BETWEEN 1970 AND 2026
),
all_years AS (
    SELECT reserve_id, unnest(range(min(survey_year), 2027))::int AS survey_year FROM seen GROUP BY reserve_id
)
SELECT reserve_id, survey_year, count(species) AS sightings, count(DISTINCT species) AS species_seen,
    count(DISTINCT species) FILTER (debut = survey_year) AS new_species,
    sum(new_species) OVER (PARTITION BY reserve_id ORDER BY survey_year)::bigint AS species_so_far
FROM all_years LEFT JOIN seen USING (reserve_id, survey_year)
GROUP BY reserve_id, survey_year
