SELECT grouping(source) = 1 AS is_total, coalesce(source, '') AS data_resource_name, count(*) AS row_count,
    count(DISTINCT scientific_name) AS distinct_names, count(*) - count(scientific_name) AS unnamed,
    count(*) - count(seen_at) AS undated, count(*) FILTER (NOT located) AS unlocated,
    min(seen_on) AS first_date, max(seen_on) AS last_date
FROM (SELECT *, coalesce(data_resource_name, '') AS source FROM sightings)
GROUP BY ROLLUP (source)
