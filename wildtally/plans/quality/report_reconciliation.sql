SELECT report,
    CASE WHEN scientific_name IS NULL THEN 'no_name'
        WHEN taxon_class IS NULL THEN 'no_class'
        WHEN report <> 'class_summary' AND taxon_order IS NULL THEN 'no_order'
        WHEN report = 'class_summary' AND exotic_mammal THEN 'exotic_mammal'
        WHEN report = 'species_summary' AND vernacular_name IS NULL THEN 'no_common_name'
        ELSE 'counted'
    END AS outcome,
    count(*) AS sightings
FROM (SELECT *, unnest(['order_summary', 'class_summary', 'species_summary']) AS report FROM sightings)
GROUP BY ALL
