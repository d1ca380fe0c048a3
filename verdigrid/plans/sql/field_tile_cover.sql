SELECT field_id, layer, zoom, x, y, count(pos)::INT AS inside_cells,
       CASE count(pos) WHEN 0 THEN 'none' WHEN 256 THEN 'all' ELSE 'some' END AS coverage
FROM (SELECT DISTINCT layer, zoom, x, y FROM layer_tiles)
JOIN field_boxes ON x BETWEEN floor(west * 2 ** zoom) AND floor(east * 2 ** zoom)
    AND y BETWEEN floor(north * 2 ** zoom) AND floor(south * 2 ** zoom)
LEFT JOIN field_cells USING (field_id, layer, zoom, x, y)
GROUP BY ALL
