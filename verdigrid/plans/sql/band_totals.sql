SELECT CASE WHEN time_ms IS NULL THEN 'spatial' ELSE 'timed' END AS kind, layer, zoom, time_ms,
       shift::INT AS shift, (tile.x >> shift)::INT AS x, (tile.y >> shift)::INT AS y, band,
       count(cell) AS cells, min(cell) AS value_min, max(cell) AS value_max,
       avg(cell) AS value_mean, stddev_pop(cell) AS value_stddev
FROM (
    SELECT layer, zoom, time_ms, x, y,
           unnest(['red', 'green', 'blue', 'nir']) AS band, unnest([red, green, blue, nir]) AS cell
    FROM all_cells) tile
JOIN range(0, 33, 3) shifts(shift) ON shift < zoom + 3
GROUP BY ALL
