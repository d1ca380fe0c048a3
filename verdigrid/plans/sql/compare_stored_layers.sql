SELECT base.layer AS base_layer, CASE WHEN own.time_ms IS NULL THEN 'spatial' ELSE 'timed' END AS kind,
       own.layer, zoom, coalesce(own.time_ms, 0) AS time_ms,
       count(DISTINCT (own.x, own.y)) AS tiles, count(own.ndvi - base.ndvi) AS cells,
       avg(own.ndvi - base.ndvi) AS mean_difference, sqrt(avg((own.ndvi - base.ndvi) ** 2)) AS rms_difference
FROM spatial_cells base
JOIN all_cells own USING (zoom, gx, gy)
WHERE own.time_ms IS NOT NULL OR own.layer > base.layer
GROUP BY base.layer, own.layer, zoom, own.time_ms
