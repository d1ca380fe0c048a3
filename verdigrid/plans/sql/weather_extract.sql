SELECT * EXCLUDE (field_id, fetched_at) FROM weather
