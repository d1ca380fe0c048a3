-- Relations that the statements of several jobs build on. u and v run from 0 to 1 across and down the map.
WITH spatial_cells AS (
    SELECT *, (gx + 0.5) / (16 * 2 ** zoom) AS u, (gy + 0.5) / (16 * 2 ** zoom) AS v,
           (nir - red) / nullif(nir + red, 0) AS ndvi, (nir - red) * 100 / nullif(nir + red, 0) AS value
    FROM (
        SELECT layer, zoom, x, y, pos, x * 16 + pos % 16 AS gx, y * 16 + pos // 16 AS gy,
               arg_min(red, tile_id) FILTER (red IS NOT NULL) AS red,
               arg_min(green, tile_id) FILTER (green IS NOT NULL) AS green,
               arg_min(blue, tile_id) FILTER (blue IS NOT NULL) AS blue,
               arg_min(nir, tile_id) FILTER (nir IS NOT NULL) AS nir
        FROM (
            SELECT tile_id, layer, zoom, x, y, unnest(range(256)) AS pos,
                   unnest(red) AS red, unnest(green) AS green, unnest(blue) AS blue, unnest(nir) AS nir
            FROM layer_tiles)
        GROUP BY ALL)
), timed_cells AS (
    SELECT *, (gx + 0.5) / (16 * 2 ** zoom) AS u, (gy + 0.5) / (16 * 2 ** zoom) AS v,
           (nir - red) / nullif(nir + red, 0) AS ndvi, (nir - red) * 100 / nullif(nir + red, 0) AS value
    FROM (
        SELECT layer, zoom, x, y, instant, pos, x * 16 + pos % 16 AS gx, y * 16 + pos // 16 AS gy,
               arg_min(red, tile_id) FILTER (red IS NOT NULL) AS red,
               arg_min(green, tile_id) FILTER (green IS NOT NULL) AS green,
               arg_min(blue, tile_id) FILTER (blue IS NOT NULL) AS blue,
               arg_min(nir, tile_id) FILTER (nir IS NOT NULL) AS nir
        FROM (
            SELECT tile_id, layer, zoom, x, y, instant, unnest(range(256)) AS pos,
                   unnest(red) AS red, unnest(green) AS green, unnest(blue) AS blue, unnest(nir) AS nir
            FROM timed_tiles)
        GROUP BY ALL)
), all_cells AS (
    SELECT *, epoch_ms(instant) AS time_ms FROM timed_cells UNION ALL BY NAME SELECT * FROM spatial_cells
), field_points AS (
    SELECT DISTINCT field_id, seq, lat, lng, (lng + 180) / 360 AS u, (1 - asinh(tan(radians(lat))) / pi()) / 2 AS v
    FROM field_vertices
), field_boxes AS (
    SELECT field_id, min(u) AS west, max(u) AS east, min(v) AS north, max(v) AS south FROM field_points GROUP BY ALL
), field_edges AS (
    SELECT field_id, u AS u1, v AS v1,
           coalesce(lead(u) OVER ring, first_value(u) OVER ring) AS u2,
           coalesce(lead(v) OVER ring, first_value(v) OVER ring) AS v2
    FROM field_points
    WINDOW ring AS (PARTITION BY field_id ORDER BY seq)
), field_cells AS (
    SELECT b.field_id, c.*
    FROM field_boxes b
    JOIN spatial_cells c ON c.u BETWEEN b.west AND b.east AND c.v BETWEEN b.north AND b.south
    JOIN field_edges e ON e.field_id = b.field_id AND (e.v1 > c.v) != (e.v2 > c.v)
    GROUP BY ALL
    HAVING count(*) FILTER (c.u < e.u1 + (c.v - e.v1) * (e.u2 - e.u1) / (e.v2 - e.v1)) % 2 = 1
), timed_field_cells AS (
    SELECT b.field_id, c.*
    FROM field_boxes b
    JOIN timed_cells c ON c.u BETWEEN b.west AND b.east AND c.v BETWEEN b.north AND b.south
    JOIN field_edges e ON e.field_id = b.field_id AND (e.v1 > c.v) != (e.v2 > c.v)
    GROUP BY ALL
    HAVING count(*) FILTER (c.u < e.u1 + (c.v - e.v1) * (e.u2 - e.u1) / (e.v2 - e.v1)) % 2 = 1
), field_series AS (
    SELECT *, lag(instant) OVER series AS previous_instant, lag(mean_ndvi) OVER series AS previous_mean
    FROM (
        SELECT field_id, layer, zoom, instant, count(*) AS cells,
               avg(ndvi) AS mean_ndvi, min(ndvi) AS min_ndvi, max(ndvi) AS max_ndvi,
               [avg((ndvi < 0.2)::INT), avg((ndvi >= 0.2 AND ndvi < 0.4)::INT), avg((ndvi >= 0.4)::INT)] AS hist
        FROM timed_field_cells
        WHERE ndvi IS NOT NULL
        GROUP BY ALL)
    WINDOW series AS (PARTITION BY field_id, layer, zoom ORDER BY instant)
), request_rings AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN rings IS NULL OR NOT json_exists(doc, '$.type') OR NOT json_exists(doc, '$.properties')
                     OR NOT json_exists(doc, '$.geometry.type') THEN 'bad_shape'
                WHEN len(flatten(rings)) < 3 THEN 'too_few'
                WHEN len(list_filter(flatten(rings), lambda p: abs(p[1]) > 85.0511 OR abs(p[2]) > 180)) > 0
                     THEN 'out_of_range'
                ELSE 'ok' END AS status
    FROM (
        SELECT *, CASE WHEN regexp_full_match(
                      json_extract(doc, '$.geometry.coordinates')::VARCHAR,
                      '\[(\[(\[[-+.0-9eE]+,[-+.0-9eE]+\],?)*\],?)*\]')
                  THEN json_extract(doc, '$.geometry.coordinates')::DOUBLE[][][] END AS rings
        FROM (
            SELECT DISTINCT request_id, layer, zoom, time_ms, CASE WHEN json_valid(polygon) THEN polygon END AS doc
            FROM summary_requests))
), request_points AS (
    SELECT request_id, ring, seq, (p[2] + 180) / 360 AS u, (1 - asinh(tan(radians(p[1]))) / pi()) / 2 AS v
    FROM (
        SELECT request_id, ring, unnest(points) AS p, unnest(range(len(points))) AS seq
        FROM (
            SELECT request_id, unnest(rings) AS points, unnest(range(len(rings))) AS ring
            FROM request_rings
            WHERE status = 'ok'))
), request_boxes AS (
    SELECT request_id, layer, zoom, time_ms, min(u) AS west, max(u) AS east, min(v) AS north, max(v) AS south
    FROM request_points JOIN request_rings USING (request_id)
    GROUP BY ALL
), request_edges AS (
    SELECT request_id, u AS u1, v AS v1,
           coalesce(lead(u) OVER joined, first_value(u) OVER joined) AS u2,
           coalesce(lead(v) OVER joined, first_value(v) OVER joined) AS v2
    FROM request_points
    WINDOW joined AS (PARTITION BY request_id ORDER BY ring, seq)
), request_cells AS (
    SELECT b.request_id, c.*
    FROM request_boxes b
    JOIN all_cells c ON c.layer = b.layer AND c.zoom = b.zoom AND c.time_ms IS NOT DISTINCT FROM b.time_ms
        AND c.u BETWEEN b.west AND b.east AND c.v BETWEEN b.north AND b.south
    JOIN request_edges e ON e.request_id = b.request_id AND (e.v1 > c.v) != (e.v2 > c.v)
    GROUP BY ALL
    HAVING count(*) FILTER (c.u < e.u1 + (c.v - e.v1) * (e.u2 - e.u1) / (e.v2 - e.v1)) % 2 = 1
), request_summaries AS (
    SELECT request_id, time_ms,
           CASE WHEN r.status != 'ok' THEN 'bad_polygon' WHEN s.cells > 0 THEN 'ok' ELSE 'empty' END AS status,
           CASE WHEN r.status = 'ok' THEN coalesce(s.tiles, 0) END AS tiles,
           CASE WHEN r.status = 'ok' THEN coalesce(s.empty_tiles, 0) END AS empty_tiles,
           CASE WHEN r.status = 'ok' THEN coalesce(s.cells, 0) END AS cells,
           score, mean, hist, printf('%.2f', round(score * 100, 2)) AS total
    FROM request_rings r
    LEFT JOIN (
        SELECT request_id, count(*) AS tiles, count(*) FILTER (n = 0) AS empty_tiles,
               sum(n)::BIGINT AS cells, sum(tile_mean) AS score
        FROM (SELECT request_id, x, y, count(value) AS n, avg(value) AS tile_mean FROM request_cells GROUP BY ALL)
        GROUP BY ALL) s USING (request_id)
    LEFT JOIN (
        SELECT request_id, avg(value) AS mean,
               [avg((value < 20)::INT), avg((value >= 20 AND value < 40)::INT), avg((value >= 40)::INT)] AS hist
        FROM request_cells
        WHERE value IS NOT NULL
        GROUP BY ALL) USING (request_id)
), weather AS (
    SELECT response_id, field_id, fetched_at, good IS NOT NULL AS ok,
           json_extract(good, '$.main.temp')::DOUBLE AS temperature,
           json_extract(good, '$.main.humidity')::DOUBLE AS humidity,
           json_extract(good, '$.main.pressure')::DOUBLE AS pressure,
           json_extract(good, '$.clouds.all')::DOUBLE AS clouds
    FROM (
        SELECT *, CASE WHEN len(list_filter(
                      json_type(doc, ['$.main.temp', '$.main.humidity', '$.main.pressure', '$.clouds.all']),
                      lambda kind: kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) = 4 THEN doc END AS good
        FROM (
            SELECT DISTINCT response_id, field_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS doc
            FROM weather_responses))
)
