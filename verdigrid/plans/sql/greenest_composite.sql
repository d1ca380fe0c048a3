SELECT layer, zoom, x, y, quarter_start, passes,
       list(best.red ORDER BY pos) AS red,
       list(best.green ORDER BY pos) AS green,
       list(best.blue ORDER BY pos) AS blue,
       list(best.nir ORDER BY pos) AS nir,
       list(best.ms ORDER BY pos) AS source_ms
FROM (
    SELECT layer, zoom, x, y, pos, date_trunc('quarter', make_timestamp(epoch_us(instant)))::DATE AS quarter_start,
           count(*) AS passes,
           first({red: red, green: green, blue: blue, nir: nir, ms: epoch_ms(instant)} ORDER BY ndvi DESC, instant)
               FILTER (ndvi IS NOT NULL) AS best
    FROM timed_cells
    GROUP BY ALL)
GROUP BY ALL
