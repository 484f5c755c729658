WITH per_species AS (
    SELECT reserve_id, species, first(vernacular_name ORDER BY filled DESC, vernacular_name) AS common_name,
        sum(n)::bigint AS sightings
    FROM (SELECT reserve_id, species, vernacular_name, count(*) AS n, count(vernacular_name) AS filled
          FROM reserve_sightings WHERE species IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT reserve_id, row_number() OVER (PARTITION BY reserve_id ORDER BY sightings DESC, species)::int AS rank_no,
    species, common_name, sightings, sightings / sum(sightings) OVER (PARTITION BY reserve_id) AS share
FROM per_species
QUALIFY rank_no <= 5
