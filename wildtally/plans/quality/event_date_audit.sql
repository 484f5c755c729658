SELECT coalesce(data_resource_name, '') AS data_resource_name,
    CASE WHEN seen_at IS NOT NULL THEN 'full'
        WHEN event_date IS NULL THEN 'missing'
        WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d{3})?)?(Z|[+-]\d\d:\d\d)?)?')
            THEN 'impossible'
        WHEN regexp_full_match(event_date, '\d{4}') THEN 'year_only'
        WHEN regexp_full_match(event_date, '\d{4}-\d\d') THEN 'month_only'
        WHEN regexp_full_match(event_date, '\d\d?/\d\d?/\d{4}') THEN 'slashed'
        WHEN regexp_matches(event_date, '^\d{4}[^/]*/\d') THEN 'range'
        ELSE 'other'
    END AS date_form,
    count(*) AS sightings,
    count(parts_date) FILTER (seen_at IS NULL) AS datable_from_parts,
    count(*) FILTER (NOT isnan(event_month + event_day) AND abs(seen_on - parts_date) > 1) AS contradicted
FROM sightings
GROUP BY 1, 2
