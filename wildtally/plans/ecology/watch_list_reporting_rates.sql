WITH findings AS (
    SELECT DISTINCT locality, seen_on, survey_year, species FROM sightings
    WHERE locality IS NOT NULL AND species IS NOT NULL AND survey_year BETWEEN 1970 AND 2026
),
yearly AS (
    SELECT species, survey_year, count(*) AS surveys, count(findings.species) AS detections
    FROM (SELECT DISTINCT species, locality FROM findings
          WHERE species IN (SELECT taxon_name FROM species_lists WHERE list_name = 'watch'))
    JOIN (SELECT DISTINCT locality, seen_on, survey_year FROM findings) USING (locality)
    LEFT JOIN findings USING (species, locality, seen_on, survey_year)
    GROUP BY ALL
)
SELECT *, detections / surveys AS reporting_rate, sum(detections) OVER five / sum(surveys) OVER five AS five_year_rate
FROM yearly
WINDOW five AS (PARTITION BY species ORDER BY survey_year RANGE 4 PRECEDING)
