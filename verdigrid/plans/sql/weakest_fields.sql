SELECT layer, zoom, (row_number() OVER (PARTITION BY layer, zoom ORDER BY round(avg(ndvi), 9), field_id))::INT AS place,
       field_id, count(*) AS cells, avg(ndvi) AS mean_ndvi, avg((ndvi < 0.2)::INT) AS low_share
FROM field_cells
WHERE ndvi IS NOT NULL
GROUP BY layer, zoom, field_id
QUALIFY place <= 10
