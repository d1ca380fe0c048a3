SELECT layer, zoom, gx, gy, instant, ndvi, avg(ndvi) OVER history AS usual_ndvi,
       stddev_samp(ndvi) OVER history AS spread, (ndvi - usual_ndvi) / spread AS z_score
FROM timed_cells
WHERE ndvi IS NOT NULL
WINDOW history AS (PARTITION BY layer, zoom, gx, gy)
QUALIFY count(*) OVER history >= 8 AND spread >= 1e-6 AND abs(z_score) > 2
