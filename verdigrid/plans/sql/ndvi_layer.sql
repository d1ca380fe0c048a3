SELECT layer, zoom, x, y, list(ndvi ORDER BY pos) AS ndvi, count(ndvi)::INT AS cells, sum(ndvi) AS ndvi_sum,
       avg(ndvi) AS valid_mean, CASE WHEN count(ndvi) = 256 THEN avg(ndvi) END AS tile_mean
FROM spatial_cells
GROUP BY ALL
