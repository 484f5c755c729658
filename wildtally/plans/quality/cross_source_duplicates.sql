WITH points AS MATERIALIZED (
    SELECT record_id, species, seen_at, data_resource_name, radians(latitude) AS lat, radians(longitude) AS lon
    FROM sightings
    WHERE located
)
SELECT a.record_id, min(b.record_id) AS original_id, arg_min(b.data_resource_name, b.record_id) AS original_source,
    count(*) AS earlier_matches
FROM points a JOIN points b USING (species, seen_at)
WHERE b.record_id < a.record_id AND a.data_resource_name <> b.data_resource_name
    AND 2 * 6371000 * asin(sqrt(sin((a.lat - b.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)) <= 100
GROUP BY ALL
