WITH per_value AS (
    SELECT clean_name, field_name, val, count(*) AS n, count(val) AS filled, min(record_id) AS first_id
    FROM (SELECT clean_name, record_id,
              unnest(['taxon_class', 'taxon_order', 'taxon_family', 'vernacular_name']) AS field_name,
              unnest([taxon_class, taxon_order, taxon_family, vernacular_name]) AS val
          FROM sightings WHERE clean_name <> '')
    GROUP BY ALL
)
SELECT clean_name, field_name, count(val) AS distinct_values, first(val ORDER BY filled DESC, val) AS usual_value,
    arg_min(val, first_id) AS earliest_value, (sum(filled) - max(filled))::bigint AS dissenting,
    sum(n - filled)::bigint AS unfilled
FROM per_value
GROUP BY ALL
HAVING count(val) >= 2
