SELECT tile_id, layer, zoom, x, y,
       list_sum(list_transform(range(21), lambda i: ((x >> i) & 1) << (2 * i) | (((y >> i) & 1) << (2 * i + 1))))::BIGINT
           AS z_index,
       (x / 2 ** zoom - 0.5) * 2 * pi() * 6378137 AS xmin, (0.5 - (y + 1) / 2 ** zoom) * 2 * pi() * 6378137 AS ymin,
       ((x + 1) / 2 ** zoom - 0.5) * 2 * pi() * 6378137 AS xmax, (0.5 - y / 2 ** zoom) * 2 * pi() * 6378137 AS ymax,
       count(*) OVER (PARTITION BY layer, zoom, x, y) AS copies, red, green, blue, nir
FROM (SELECT DISTINCT * FROM layer_tiles)
