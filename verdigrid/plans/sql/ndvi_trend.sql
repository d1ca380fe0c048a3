SELECT layer, zoom, gx, gy, count(*) AS readings, min(instant) AS first_instant, max(instant) AS last_instant,
       avg(ndvi) AS mean_ndvi, regr_slope(ndvi, epoch_ms(instant)) * 365.25 * 86400000 AS slope
FROM timed_cells
WHERE ndvi IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
