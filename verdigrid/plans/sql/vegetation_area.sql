SELECT layer, zoom, coalesce(CASE WHEN value < 20 THEN 'low' WHEN value < 40 THEN 'medium' WHEN value >= 40 THEN 'high' END, 'nodata')
           AS vegetation,
       count(*) AS cells,
       sum((40075.016686 * cos(atan(sinh(pi() * (1 - 2 * v)))) / (16 * 2 ** zoom)) ** 2) AS area_km2,
       nullif(count(value), 0) / sum(count(value)) OVER (PARTITION BY layer, zoom) AS share
FROM spatial_cells
GROUP BY layer, zoom, vegetation
