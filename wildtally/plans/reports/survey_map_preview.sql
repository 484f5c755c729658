SELECT row_number() OVER (ORDER BY event_date, scientific_name NULLS LAST, latitude, longitude)::int AS row_no,
    event_date, scientific_name, latitude, longitude, count(*) OVER () AS total_rows,
    min(event_date) OVER () AS first_date, max(event_date) OVER () AS last_date
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM mappable WHERE event_date >= '2026-02-28')
QUALIFY row_no <= 5
