SELECT layer, zoom, x, y, formula, list(result ORDER BY pos) AS results, count(result)::INT AS cells
FROM (
    SELECT *, unnest(['ndwi', 'evi', 'ratio']) AS formula,
           unnest([(green - nir) / nullif(green + nir, 0),
                   2.5e0 * (nir - red) / nullif(nir + 6 * red - 7.5e0 * blue + 10000, 0),
                   nir / nullif(red, 0)]) AS result
    FROM spatial_cells)
GROUP BY ALL
