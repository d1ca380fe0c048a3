SELECT request_id, time_ms IS NOT NULL AS timed, status, cells, score, hist, total FROM request_summaries
