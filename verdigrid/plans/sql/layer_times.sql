SELECT layer, zoom, instant, epoch_ms(instant) AS time_ms, count(DISTINCT (x, y)) AS tiles,
       count(DISTINCT (x, y)) / any_value(positions) AS coverage
FROM timed_tiles
JOIN (SELECT layer, zoom, count(DISTINCT (x, y)) AS positions FROM timed_tiles GROUP BY ALL) USING (layer, zoom)
GROUP BY ALL
