SELECT * EXCLUDE (time_ms) FROM request_summaries WHERE time_ms IS NOT NULL
