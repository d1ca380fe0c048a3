SELECT field_id, layer, zoom, instant, cells, mean_ndvi, previous_instant, previous_mean
FROM field_series
WHERE previous_mean - mean_ndvi > 0.15
