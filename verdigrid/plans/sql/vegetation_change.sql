WITH peaks AS (
    SELECT *, CASE WHEN peak < 20 THEN 'low' WHEN peak < 40 THEN 'medium' WHEN peak >= 40 THEN 'high' END AS class
    FROM (
        SELECT layer, zoom, gx, gy, year(make_timestamp(epoch_us(instant)))::INT AS peak_year, max(value) AS peak
        FROM timed_cells
        WHERE value IS NOT NULL
        GROUP BY ALL)
)
SELECT layer, zoom, a.peak_year AS from_year, a.class AS from_class, b.class AS to_class,
       count(*) AS cells, avg(b.peak - a.peak) AS mean_change
FROM peaks a JOIN peaks b USING (layer, zoom, gx, gy)
WHERE b.peak_year = a.peak_year + 1
GROUP BY ALL
