SELECT scientific_name, name_deleted, clean_name AS name_collapsed, name_spaced,
    name_deleted = clean_name AND clean_name = name_spaced AS all_agree, count(*) AS sightings
FROM sightings
WHERE scientific_name IS NOT NULL
GROUP BY ALL
