SELECT DISTINCT * EXCLUDE (loaded_at) FROM mappable WHERE event_date >= '2026-02-28'
