SELECT *, sum(score) OVER (PARTITION BY field_id) AS overall_score
FROM (
    SELECT field_id, layer, zoom, count(DISTINCT (x, y)) AS tiles, count(*) AS cells,
           sum(value / in_tile) AS score, avg(value) AS mean,
           [avg((value < 20)::INT), avg((value >= 20 AND value < 40)::INT), avg((value >= 40)::INT)] AS hist
    FROM (
        SELECT *, count(*) OVER (PARTITION BY field_id, layer, zoom, x, y) AS in_tile
        FROM field_cells
        WHERE value IS NOT NULL)
    GROUP BY ALL)
