SELECT layer, zoom, block_x, block_y,
       count(coalesce(red, green, blue, nir)) FILTER (in_core) AS core_cells,
       count(coalesce(red, green, blue, nir)) FILTER (NOT in_core) AS border_cells,
       sum(coalesce(red, 0) + coalesce(green, 0) + coalesce(blue, 0) + coalesce(nir, 0))::BIGINT AS value_sum,
       coalesce(sum(((gy - block_y * 256 + 30) * 316 + gx - block_x * 256 + 30) * nir), 0)::BIGINT AS nir_moment
FROM (
    SELECT *, gx // 256 = block_x AND gy // 256 = block_y AS in_core
    FROM (SELECT DISTINCT layer, zoom, x // 16 AS block_x, y // 16 AS block_y FROM layer_tiles)
    JOIN spatial_cells USING (layer, zoom)
    WHERE gx - block_x * 256 BETWEEN -30 AND 285 AND gy - block_y * 256 BETWEEN -30 AND 285)
GROUP BY ALL
