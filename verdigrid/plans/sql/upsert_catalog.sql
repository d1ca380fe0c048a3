SELECT layer, zoom, x, y, versions, updated_at,
       list(red ORDER BY pos) AS red,
       list(green ORDER BY pos) AS green,
       list(blue ORDER BY pos) AS blue,
       list(nir ORDER BY pos) AS nir
FROM (
    SELECT layer, zoom, x, y, pos, count(DISTINCT tile_id) AS versions, max(written_at) AS updated_at,
           first(red ORDER BY written_at DESC, tile_id DESC) FILTER (red IS NOT NULL) AS red,
           first(green ORDER BY written_at DESC, tile_id DESC) FILTER (green IS NOT NULL) AS green,
           first(blue ORDER BY written_at DESC, tile_id DESC) FILTER (blue IS NOT NULL) AS blue,
           first(nir ORDER BY written_at DESC, tile_id DESC) FILTER (nir IS NOT NULL) AS nir
    FROM (
        SELECT tile_id, written_at, layer, zoom, x, y, unnest(range(256)) AS pos,
               unnest(red) AS red, unnest(green) AS green, unnest(blue) AS blue, unnest(nir) AS nir
        FROM layer_tiles)
    GROUP BY ALL)
GROUP BY ALL
