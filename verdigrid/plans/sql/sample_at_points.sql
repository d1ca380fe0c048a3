SELECT point_id, layer, zoom, gx, gy, instant, red, green, blue, nir, ndvi
FROM (
    SELECT point_id, surveyed_at, zoom, floor((lng + 180) / 360 * 16 * 2 ** zoom)::BIGINT AS gx,
           floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 16 * 2 ** zoom)::BIGINT AS gy
    FROM (SELECT *, unnest(range(21))::INT AS zoom FROM ground_points)
    WHERE abs(lat) < 85.0511 AND lng >= -180 AND lng < 180 AND surveyed_at IS NOT NULL)
JOIN timed_cells USING (zoom, gx, gy)
WHERE ndvi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY point_id, layer, zoom ORDER BY abs(epoch_us(instant) - epoch_us(surveyed_at)), instant) = 1
