WITH offsets AS (
    SELECT record_id, reserve_id, species, 111195 * cos(radians(latitude)) AS east_scale,
        (x1 - longitude) * east_scale AS x, (y1 - latitude) * 111195 AS y,
        (x2 - x1) * east_scale AS dx, (y2 - y1) * 111195 AS dy,
        if(dx = 0 AND dy = 0, 0, least(greatest(-(x * dx + y * dy) / (dx * dx + dy * dy), 0), 1)) AS along
    FROM sightings JOIN reserve_edges ON latitude BETWEEN least(y1, y2) - 0.01 AND greatest(y1, y2) + 0.01
    WHERE located AND species IN (SELECT scientific_name FROM species_statuses)
)
SELECT *
FROM (SELECT record_id, reserve_id, species, min(sqrt((x + along * dx) ** 2 + (y + along * dy) ** 2)) AS distance_m
      FROM offsets GROUP BY ALL)
ANTI JOIN containment USING (record_id, reserve_id)
WHERE distance_m <= 1000
