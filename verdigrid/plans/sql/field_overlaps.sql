WITH inside AS (
    SELECT c.field_id, u, v
    FROM (
        SELECT field_id, u, (unnest(range(floor(north * 2 ** 17)::INT, floor(south * 2 ** 17)::INT + 1)) + 0.5) / 2 ** 17 AS v
        FROM (
            SELECT *, (unnest(range(floor(west * 2 ** 17)::INT, floor(east * 2 ** 17)::INT + 1)) + 0.5) / 2 ** 17 AS u
            FROM field_boxes)) c
    JOIN field_edges e ON e.field_id = c.field_id AND (v1 > v) != (v2 > v)
    GROUP BY ALL
    HAVING count(*) FILTER (u < u1 + (v - v1) * (u2 - u1) / (v2 - v1)) % 2 = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY field_id) AS cells FROM inside
)
SELECT a.field_id AS field_a, b.field_id AS field_b, count(*) AS shared_cells, a.cells AS cells_a, b.cells AS cells_b,
       count(*) / (a.cells + b.cells - count(*)) AS overlap
FROM sized a JOIN sized b ON a.u = b.u AND a.v = b.v AND a.field_id < b.field_id
GROUP BY a.field_id, b.field_id, a.cells, b.cells
