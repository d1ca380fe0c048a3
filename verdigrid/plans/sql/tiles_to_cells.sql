SELECT layer, zoom, gx, gy, degrees(atan(sinh(pi() * (1 - 2 * v)))) AS lat, u * 360 - 180 AS lng,
       red::DOUBLE AS red, green::DOUBLE AS green, blue::DOUBLE AS blue, nir::DOUBLE AS nir
FROM spatial_cells
WHERE coalesce(red, green, blue, nir) IS NOT NULL
