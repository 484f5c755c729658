WITH findings AS (
    SELECT *, count(*) OVER (PARTITION BY species) AS own, count(DISTINCT (locality, seen_on)) OVER () AS n
    FROM (SELECT DISTINCT locality, seen_on, species FROM sightings
          WHERE locality IS NOT NULL AND species IS NOT NULL AND seen_on IS NOT NULL)
)
SELECT a.species AS species_a, b.species AS species_b, count(*) AS shared_surveys,
    count(*) / (a.own + b.own - count(*)) AS jaccard, count(*) * a.n / (a.own * b.own) AS lift
FROM findings a JOIN findings b USING (locality, seen_on)
WHERE a.species < b.species
GROUP BY a.species, b.species, a.own, b.own, a.n
HAVING count(*) >= 3
