WITH monthly AS (
    SELECT *, n / sum(n) OVER (PARTITION BY m) AS rate
    FROM (SELECT species, month(seen_on)::int AS m, count(*) AS n FROM sightings
          WHERE species IS NOT NULL AND survey_year BETWEEN 1970 AND 2026 GROUP BY ALL)
)
SELECT species,
    max(if(m = 1, n, 0)) AS n_jan, max(if(m = 2, n, 0)) AS n_feb, max(if(m = 3, n, 0)) AS n_mar,
    max(if(m = 4, n, 0)) AS n_apr, max(if(m = 5, n, 0)) AS n_may, max(if(m = 6, n, 0)) AS n_jun,
    max(if(m = 7, n, 0)) AS n_jul, max(if(m = 8, n, 0)) AS n_aug, max(if(m = 9, n, 0)) AS n_sep,
    max(if(m = 10, n, 0)) AS n_oct, max(if(m = 11, n, 0)) AS n_nov, max(if(m = 12, n, 0)) AS n_dec,
    first(m ORDER BY rate DESC, m) AS peak_month, max(rate) AS peak_rate
FROM monthly
GROUP BY ALL
