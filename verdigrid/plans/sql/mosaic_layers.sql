SELECT layer, zoom, x, y, sources, (count(red) + count(green) + count(blue) + count(nir) - first_values)::INT AS filled,
       list(red ORDER BY pos) AS red,
       list(green ORDER BY pos) AS green,
       list(blue ORDER BY pos) AS blue,
       list(nir ORDER BY pos) AS nir
FROM spatial_cells
JOIN (
    SELECT layer, zoom, x, y, count(DISTINCT tile_id) AS sources,
           arg_min(list_count(red) + list_count(green) + list_count(blue) + list_count(nir), tile_id) AS first_values
    FROM layer_tiles
    GROUP BY ALL) USING (layer, zoom, x, y)
GROUP BY layer, zoom, x, y, sources, first_values
