-- Fields are cut into trapezoids between the rows, vertices and crossings of their edges. A trapezoid's area in a
-- cell is the area east of its west side less that east of its east side.
WITH edges AS MATERIALIZED (
    SELECT field_id, zoom, u1 * n AS x1, v1 * n AS y1, v2 * n AS y2, (u2 * n - u1 * n) / (v2 * n - v1 * n) AS slope
    FROM field_edges
    JOIN (
        SELECT DISTINCT field_id, zoom, 16 * 2 ** zoom AS n
        FROM field_boxes
        JOIN layer_tiles ON x BETWEEN floor(west * 2 ** zoom) AND floor(east * 2 ** zoom)
                        AND y BETWEEN floor(north * 2 ** zoom) AND floor(south * 2 ** zoom)) USING (field_id)
    WHERE v1 != v2
), levels AS (
    SELECT field_id, zoom, unnest([y1, y2]) AS top FROM edges
    UNION
    SELECT field_id, zoom, unnest(range(ceil(least(y1, y2))::BIGINT, ceil(greatest(y1, y2))::BIGINT)) FROM edges
    UNION
    SELECT field_id, zoom, a.y1 + (b.x1 + (a.y1 - b.y1) * b.slope - a.x1) / (a.slope - b.slope) AS crossing
    FROM edges a JOIN edges b USING (field_id, zoom)
    WHERE a.slope < b.slope AND (crossing - a.y1) * (crossing - a.y2) < 0 AND (crossing - b.y1) * (crossing - b.y2) < 0
), sides AS (
    SELECT field_id, zoom, top, bottom, x1 + (top - y1) * slope AS upper, x1 + (bottom - y1) * slope AS lower,
           row_number() OVER (PARTITION BY field_id, zoom, top ORDER BY x1 + ((top + bottom) / 2 - y1) * slope) - 1 AS place
    FROM (SELECT *, lead(top) OVER (PARTITION BY field_id, zoom ORDER BY top) AS bottom FROM levels)
    JOIN edges USING (field_id, zoom)
    WHERE least(y1, y2) <= top AND bottom <= greatest(y1, y2)
), passed AS (
    SELECT field_id, zoom, floor(top)::BIGINT AS gy, unnest(range(first, last + 1)) AS gx,
           (bottom - top) * (1 - 2 * (place % 2)) AS height, least(upper, lower) AS west, greatest(upper, lower) AS east
    FROM (
        SELECT *, floor(min(least(upper, lower)) OVER trapezoid)::BIGINT AS first,
               floor(max(greatest(upper, lower)) OVER trapezoid)::BIGINT AS last
        FROM sides
        WINDOW trapezoid AS (PARTITION BY field_id, zoom, top, place // 2))
), parts AS MATERIALIZED (
    SELECT field_id, zoom, gx, gy,
           sum(height * CASE WHEN east = west THEN 1 - low
                             ELSE (least(east - gx, 0) - least(west - gx, 0) + (high - low) * (1 - (low + high) / 2))
                                  / (east - west) END) AS share,
           share * 100 * (40075.016686 * cos(atan(sinh(pi() * (1 - (gy + 0.5) / (8 * 2 ** zoom))))) / (16 * 2 ** zoom)) ** 2
               AS part
    FROM (SELECT *, least(greatest(west - gx, 0), 1) AS low, least(greatest(east - gx, 0), 1) AS high FROM passed)
    GROUP BY field_id, zoom, gx, gy
    HAVING share >= 1e-9
)
SELECT field_id, layer, zoom, field_ha,
       coalesce(sum(part) FILTER (value < 20), 0) AS low_ha,
       coalesce(sum(part) FILTER (value >= 20 AND value < 40), 0) AS medium_ha,
       coalesce(sum(part) FILTER (value >= 40), 0) AS high_ha,
       sum(part * value) / sum(part) FILTER (value IS NOT NULL) AS mean
FROM parts
JOIN spatial_cells USING (zoom, gx, gy)
JOIN (SELECT field_id, zoom, sum(part) AS field_ha FROM parts GROUP BY ALL) USING (field_id, zoom)
GROUP BY ALL
