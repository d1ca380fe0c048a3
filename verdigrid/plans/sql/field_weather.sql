SELECT s.field_id, layer, zoom, instant, mean_ndvi, response_id, fetched_at, temperature, humidity, pressure, clouds
FROM field_series s
LEFT JOIN weather w ON w.field_id = s.field_id AND ok
    AND epoch_us(instant) - epoch_us(fetched_at) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY s.field_id, layer, zoom, instant ORDER BY fetched_at DESC, response_id DESC) = 1
