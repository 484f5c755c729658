WITH per_species AS (
    SELECT zoom, floor((longitude + 180) / 360 * 2 ** zoom)::int AS tile_x,
        floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom)::int AS tile_y,
        species, count(*) AS n, max(seen_on) AS latest
    FROM (SELECT *, unnest([5, 8, 11, 14]) AS zoom FROM sightings)
    WHERE seen_on >= DATE '2026-02-28' AND abs(latitude) <= 85 AND longitude >= -180 AND longitude < 180
    GROUP BY ALL
)
SELECT zoom, tile_x, tile_y, sum(n)::bigint AS sightings, count(species) AS species_count,
    first(species ORDER BY species IS NULL, n DESC, species) AS top_species, max(latest) AS last_date
FROM per_species
GROUP BY ALL
