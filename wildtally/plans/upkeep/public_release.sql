SELECT record_id, species, event_date, withheld,
    if(located, if(withheld, (floor(latitude * 10) + 0.5) / 10, latitude), NULL) AS latitude,
    if(located, if(withheld, (floor(longitude * 10) + 0.5) / 10, longitude), NULL) AS longitude,
    if(withheld, NULL, locality) AS locality, if(withheld, NULL, verbatim_locality) AS verbatim_locality
FROM (SELECT *, if(species IS NULL, flagged, bool_or(flagged) OVER (PARTITION BY species)) AS withheld FROM sightings)
