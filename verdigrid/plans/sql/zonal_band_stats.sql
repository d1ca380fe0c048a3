WITH edges AS (
    SELECT request_id, u AS u1, v AS v1,
           coalesce(lead(u) OVER own, first_value(u) OVER own) AS u2,
           coalesce(lead(v) OVER own, first_value(v) OVER own) AS v2
    FROM request_points
    WINDOW own AS (PARTITION BY request_id, ring ORDER BY seq)
), inside AS (
    SELECT b.request_id, c.*
    FROM request_boxes b
    JOIN spatial_cells c ON c.layer = b.layer AND c.zoom = b.zoom
        AND c.u BETWEEN b.west AND b.east AND c.v BETWEEN b.north AND b.south
    JOIN edges e ON e.request_id = b.request_id AND (e.v1 > c.v) != (e.v2 > c.v)
    GROUP BY ALL
    HAVING count(*) FILTER (c.u < e.u1 + (c.v - e.v1) * (e.u2 - e.u1) / (e.v2 - e.v1)) % 2 = 1
)
SELECT request_id, band, count(cell) AS cells, min(cell) AS value_min, max(cell) AS value_max,
       avg(cell) AS value_mean, stddev_pop(cell) AS value_stddev
FROM (SELECT request_id, unnest(['red', 'green', 'blue', 'nir']) AS band FROM request_boxes WHERE time_ms IS NULL)
LEFT JOIN (
    SELECT request_id, unnest(['red', 'green', 'blue', 'nir']) AS band, unnest([red, green, blue, nir]) AS cell
    FROM inside) USING (request_id, band)
GROUP BY ALL
