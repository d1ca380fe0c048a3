SELECT layer, zoom, ramp, upper_bound, rgba,
       count(*) FILTER (ndvi > lower_bound AND ndvi <= upper_bound) AS cells,
       count(*) FILTER (ndvi > lower_bound AND ndvi <= upper_bound) / nullif(count(ndvi), 0) AS share
FROM spatial_cells, (
    SELECT *, lag(upper_bound, 1, '-inf') OVER (PARTITION BY ramp ORDER BY upper_bound) AS lower_bound
    FROM color_breaks)
GROUP BY ALL
