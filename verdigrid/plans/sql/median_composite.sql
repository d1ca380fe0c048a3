SELECT layer, zoom, x, y, image_year, passes,
       list(red ORDER BY pos) AS red,
       list(green ORDER BY pos) AS green,
       list(blue ORDER BY pos) AS blue,
       list(nir ORDER BY pos) AS nir
FROM (
    SELECT layer, zoom, x, y, pos, year(make_timestamp(epoch_us(instant)))::INT AS image_year, count(*) AS passes,
           median(red) AS red, median(green) AS green, median(blue) AS blue, median(nir) AS nir
    FROM timed_cells
    GROUP BY ALL)
GROUP BY ALL
