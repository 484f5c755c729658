WITH taxa AS (
    SELECT level_no, lineage[:level_no] AS taxon, count(*) AS n, count(DISTINCT scientific_name) AS distinct_names
    FROM (SELECT scientific_name, unnest(range(7))::int AS level_no,
              [coalesce(step, '') FOR step IN [kingdom, phylum, taxon_class, taxon_order, taxon_family, genus]]
                  AS lineage
          FROM occurrences)
    GROUP BY ALL
)
SELECT t.level_no, coalesce(t.taxon[1], '') AS kingdom, coalesce(t.taxon[2], '') AS phylum,
    coalesce(t.taxon[3], '') AS taxon_class, coalesce(t.taxon[4], '') AS taxon_order,
    coalesce(t.taxon[5], '') AS taxon_family, coalesce(t.taxon[6], '') AS genus,
    t.n AS sightings, t.distinct_names, t.n / parent.n AS share_of_parent
FROM taxa t JOIN taxa parent ON parent.taxon = t.taxon[:greatest(t.level_no - 1, 0)]
