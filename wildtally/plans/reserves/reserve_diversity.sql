SELECT reserve_id, sum(n)::bigint AS sightings, count(*) AS richness, 0 - sum(p * ln(p)) AS shannon,
    1 - sum(p * p) AS simpson,
    count(*) + count_if(n = 1) * (count_if(n = 1) - 1) / (2 * (count_if(n = 2) + 1)) AS estimated_richness
FROM (SELECT reserve_id, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY reserve_id) AS p
      FROM reserve_sightings WHERE species IS NOT NULL GROUP BY reserve_id, species)
GROUP BY ALL
