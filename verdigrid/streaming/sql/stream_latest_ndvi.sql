SELECT layer, zoom, x, y, list(latest ORDER BY pos) AS ndvi, list(ms ORDER BY pos) AS source_ms, count(latest)::INT AS cells
FROM (
    SELECT layer, zoom, x, y, pos, first(ndvi ORDER BY instant DESC, tile_id) FILTER (ndvi IS NOT NULL) AS latest,
           max(epoch_ms(instant)) FILTER (ndvi IS NOT NULL) AS ms
    FROM (
        SELECT tile_id, layer, zoom, x, y, instant, unnest(range(256)) AS pos,
               (unnest(nir) - unnest(red)) / nullif(unnest(nir) + unnest(red), 0) AS ndvi
        FROM timed_tiles)
    GROUP BY ALL)
GROUP BY ALL
