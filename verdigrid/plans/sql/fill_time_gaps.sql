SELECT layer, zoom, x, y, instant, list(result ORDER BY pos) AS ndvi,
       count(ndvi)::INT AS observed, (count(result) - count(ndvi))::INT AS filled
FROM (
    SELECT *, last_value(reading IGNORE NULLS) OVER (PARTITION BY layer, zoom, x, y, pos ORDER BY instant) AS a,
           last_value(reading IGNORE NULLS) OVER (PARTITION BY layer, zoom, x, y, pos ORDER BY instant DESC) AS b,
           coalesce(ndvi, a[2] + (b[2] - a[2]) * (epoch_ms(instant) - a[1]) / (b[1] - a[1])) AS result
    FROM (SELECT *, unnest(range(256)) AS pos FROM (SELECT DISTINCT layer, zoom, x, y FROM timed_tiles))
    JOIN (SELECT DISTINCT layer, zoom, instant FROM timed_tiles) USING (layer, zoom)
    LEFT JOIN (SELECT *, [epoch_ms(instant), ndvi] AS reading FROM timed_cells WHERE ndvi IS NOT NULL)
        USING (layer, zoom, x, y, instant, pos))
GROUP BY ALL
