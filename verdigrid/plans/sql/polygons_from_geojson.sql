SELECT request_id, status, list_transform(ring, lambda p: p[1]) AS lats, list_transform(ring, lambda p: p[2]) AS lngs
FROM (SELECT *, CASE WHEN status = 'ok' THEN flatten(rings) || flatten(rings)[:1] END AS ring FROM request_rings)
