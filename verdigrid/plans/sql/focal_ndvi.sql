SELECT c.layer, c.zoom, c.gx, c.gy, count(*)::INT AS cells,
       avg(n.ndvi) AS focal_mean, min(n.ndvi) AS focal_min, max(n.ndvi) AS focal_max
FROM (SELECT layer, zoom, gx, gy, unnest(range(25)) AS k FROM spatial_cells WHERE ndvi IS NOT NULL) c
JOIN spatial_cells n ON n.layer = c.layer AND n.zoom = c.zoom AND n.gx = c.gx + k % 5 - 2 AND n.gy = c.gy + k // 5 - 2
WHERE n.ndvi IS NOT NULL
GROUP BY ALL
