SELECT field_id, tile_id, layer, zoom, x, y, instant,
       list_sum(list_transform(range(20), lambda i:
           (((x >> i) & 1) + 2 * ((y >> i) & 1) + 4 * (((epoch_ms(instant) // 86400000) >> i) & 1)) << (3 * i)
       ))::BIGINT AS z_index,
       len(list_filter(range(1, 257), lambda i: red[i] + nir[i] IS NOT NULL))::INT AS cells
FROM (SELECT DISTINCT * FROM timed_tiles)
JOIN field_boxes ON x BETWEEN floor(west * 2 ** zoom) AND floor(east * 2 ** zoom)
    AND y BETWEEN floor(north * 2 ** zoom) AND floor(south * 2 ** zoom)
WHERE make_timestamp(epoch_us(instant)) >= '2022-06-01' AND make_timestamp(epoch_us(instant)) < '2023-03-01'
