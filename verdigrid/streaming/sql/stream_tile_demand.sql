SELECT make_timestamp(epoch_us(received_at))::DATE AS request_day, r.layer, r.zoom, r.x, r.y, count(*) AS requests,
       count(time_ms) AS timed_requests, count(*) FILTER (t.layer IS NULL) AS misses
FROM (SELECT DISTINCT * FROM tile_requests) r
LEFT JOIN (
    SELECT layer, zoom, x, y, epoch_ms(instant) AS ms FROM timed_tiles
    UNION
    SELECT layer, zoom, x, y, NULL FROM layer_tiles) t
    ON t.layer = r.layer AND t.zoom = r.zoom AND t.x = r.x AND t.y = r.y AND ms IS NOT DISTINCT FROM time_ms
GROUP BY ALL
