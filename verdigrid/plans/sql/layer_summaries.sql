SELECT layer, zoom, count(*) FILTER (pos = 0) AS tiles, count(*) FILTER (pos = 0 AND in_tile = 0) AS empty_tiles,
       count(value) AS cells, sum(value / in_tile) AS score, avg(value) AS mean,
       CASE WHEN count(value) > 0
            THEN [avg((value < 20)::INT), avg((value >= 20 AND value < 40)::INT), avg((value >= 40)::INT)] END AS hist
FROM (SELECT *, count(value) OVER (PARTITION BY layer, zoom, x, y) AS in_tile FROM spatial_cells)
GROUP BY GROUPING SETS ((layer, zoom), ())
