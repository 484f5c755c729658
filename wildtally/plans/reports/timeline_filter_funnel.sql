WITH reached AS (
    SELECT scientific_name,
        CASE WHEN taxon_rank IS DISTINCT FROM 'species' THEN 1
            WHEN establishment_means = 'introduced' THEN 2
            WHEN event_year IS NULL OR isnan(event_year) OR event_year < 1970 THEN 3
            WHEN NOT fits_timeline THEN 4
            WHEN count_if(fits_timeline) OVER (PARTITION BY scientific_name) < 2 THEN 5
            ELSE 6
        END AS last_stage
    FROM sightings
)
SELECT stage_no, stage,
    (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS rows_left,
    (SELECT count(*) FROM reached WHERE last_stage = stage_no - 1) AS rows_removed,
    (SELECT count(DISTINCT scientific_name) FROM reached WHERE last_stage >= stage_no) AS names_left
FROM (VALUES (1, 'loaded'), (2, 'species_rank'), (3, 'native'), (4, 'since_1970'), (5, 'dated_named'),
             (6, 'repeated_species')) stages(stage_no, stage)
