SELECT field_id, xs, ys, list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax,
       list_sum(list_transform(range(1, len(xs)), lambda i: sqrt((xs[i + 1] - xs[i]) ** 2 + (ys[i + 1] - ys[i]) ** 2)))
           AS perimeter
FROM (
    SELECT field_id, list(mx ORDER BY seq) || [arg_min(mx, seq)] AS xs, list(my ORDER BY seq) || [arg_min(my, seq)] AS ys
    FROM (SELECT *, 6378137 * radians(lng) AS mx, 6378137 * asinh(tan(radians(lat))) AS my FROM field_points)
    GROUP BY ALL)
