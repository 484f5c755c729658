SELECT record_id, nullif(scientific_name, '') AS scientific_name, nullif(vernacular_name, '') AS vernacular_name,
    nullif(event_date, '') AS event_date, if(isnan(event_year), NULL, event_year) AS event_year,
    if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
        nullif(recorded_by, '') AS recorded_by,
    nullif(data_generalizations, '') AS data_generalizations, nullif(occurrence_remarks, '') AS occurrence_remarks
FROM occurrences
