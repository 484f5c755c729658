WITH orders AS (
    SELECT taxon_order, taxon_class, count(DISTINCT scientific_name) AS total_species,
        count(scientific_name) AS total_observations
    FROM occurrences
    WHERE taxon_order IS NOT NULL AND taxon_class IS NOT NULL
    GROUP BY ALL
),
usual_names AS (
    SELECT taxon_order, first(vernacular_name ORDER BY n DESC, vernacular_name) AS usual_name
    FROM (SELECT taxon_order, vernacular_name, count(vernacular_name) AS n FROM occurrences GROUP BY ALL)
    GROUP BY ALL
)
SELECT orders.*,
    round_even(total_observations / nullif(sum(total_observations) OVER (), 0)::double * 100 * 10, 0) / 10
        AS proportion,
    coalesce(usual_name, 'Other Species') AS order_description
FROM orders JOIN usual_names USING (taxon_order)
