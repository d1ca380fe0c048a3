SELECT CASE WHEN time_ms IS NULL THEN 'spatial' ELSE 'timed' END AS kind, layer, zoom, time_ms,
       shift::INT AS shift, (tile.x >> shift)::INT AS x, (tile.y >> shift)::INT AS y,
       count(*) AS tiles, count(*) FILTER (n = 0) AS empty_tiles, sum(n)::BIGINT AS cells,
       sum(total / nullif(n, 0)) AS score, sum(total) / nullif(sum(n), 0) AS mean,
       CASE WHEN sum(n) > 0 THEN [sum(low) / sum(n), sum(n - low - high) / sum(n), sum(high) / sum(n)] END AS hist
FROM (
    SELECT layer, zoom, time_ms, x, y, count(value) AS n, sum(value) AS total,
           count(*) FILTER (value < 20) AS low, count(*) FILTER (value >= 40) AS high
    FROM all_cells
    GROUP BY ALL) tile
JOIN range(0, 33, 3) shifts(shift) ON shift < zoom + 3
GROUP BY ALL
