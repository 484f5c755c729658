WITH checks AS (SELECT DISTINCT * FROM identification_reviews WHERE reviewer IS NOT NULL),
opinions AS (
    SELECT record_id, reviewer, verdict FROM checks WHERE verdict IN ('confirmed', 'renamed')
    QUALIFY row_number() OVER (PARTITION BY record_id, reviewer ORDER BY reviewed_at DESC, review_id DESC) = 1
),
compared AS (
    SELECT own.reviewer, count(*) AS others, avg((own.verdict = other.verdict)::int) AS agreement
    FROM opinions own JOIN opinions other ON own.record_id = other.record_id AND own.reviewer != other.reviewer
    GROUP BY 1
)
SELECT reviewer, count(*) AS reviews, count(*) FILTER (verdict = 'confirmed') AS confirmed,
    count(*) FILTER (verdict = 'renamed') AS renamed, count(*) FILTER (verdict = 'unsure') AS unsure,
    coalesce(others, 0) AS second_opinions, agreement
FROM checks LEFT JOIN compared USING (reviewer)
GROUP BY reviewer, others, agreement
