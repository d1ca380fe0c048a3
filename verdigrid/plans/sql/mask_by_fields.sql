SELECT field_id, layer, zoom, x, y, count(inside.gx)::INT AS inside_cells,
       list(red ORDER BY pos) AS red,
       list(green ORDER BY pos) AS green,
       list(blue ORDER BY pos) AS blue,
       list(nir ORDER BY pos) AS nir
FROM (SELECT *, unnest(range(256)) AS pos FROM (SELECT DISTINCT field_id, layer, zoom, x, y FROM field_cells))
LEFT JOIN field_cells inside USING (field_id, layer, zoom, x, y, pos)
GROUP BY ALL
