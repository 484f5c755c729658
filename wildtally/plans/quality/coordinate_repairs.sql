WITH anchors AS (
    SELECT locality, radians((floor(latitude * 10) + 0.5) / 10) AS lat,
        radians((floor(longitude * 10) + 0.5) / 10) AS lon
    FROM sightings
    WHERE located
    GROUP BY 1, 2, 3
    QUALIFY count(*) >= 3 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY locality)
),
readings AS (
    SELECT record_id, locality, latitude AS given_latitude, longitude AS given_longitude, lat, lon,
        unnest(['none', 'swapped', 'latitude_sign', 'longitude_sign']) AS slip,
        unnest([latitude, longitude, -latitude, latitude]) AS y,
            unnest([longitude, latitude, longitude, -longitude]) AS x
    FROM occurrences JOIN anchors USING (locality)
)
SELECT record_id, locality, given_latitude, given_longitude, slip, y AS latitude, x AS longitude
FROM readings
WHERE abs(y) <= 90 AND abs(x) <= 180
    AND sin((radians(y) - lat) / 2) ** 2 + cos(radians(y)) * cos(lat) * sin((radians(x) - lon) / 2) ** 2
        <= sin(25000 / 6371000 / 2) ** 2
QUALIFY NOT bool_or(slip = 'none') OVER (PARTITION BY record_id)
