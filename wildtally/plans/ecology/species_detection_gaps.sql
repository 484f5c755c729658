WITH seen AS (
    SELECT *, seen_on - lag(seen_on) OVER (PARTITION BY scientific_name ORDER BY seen_on) AS gap,
        survey_year - dense_rank() OVER (PARTITION BY scientific_name ORDER BY survey_year) AS run
    FROM (SELECT DISTINCT scientific_name, seen_on, survey_year FROM sightings WHERE fits_timeline)
)
SELECT scientific_name, count(*) AS days_seen, min(seen_on) AS first_date, max(seen_on) AS last_date,
    max(gap)::int AS longest_gap_days, first(seen_on ORDER BY gap DESC NULLS LAST, seen_on) AS gap_ended,
    max(run_years)::int AS longest_year_run
FROM (SELECT *, count(DISTINCT survey_year) OVER (PARTITION BY scientific_name, run) AS run_years FROM seen)
GROUP BY ALL
HAVING count(*) >= 2
