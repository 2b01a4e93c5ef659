WITH calls AS (
    SELECT DISTINCT request_id, address_id,
        CASE WHEN NOT $shape_is_void AND (abs(first.x) > 180 OR abs(first.y) > 90) THEN first END AS own
    FROM (SELECT *, flatten(shape.paths)[1] AS first FROM work_requests)
), addresses AS (
    SELECT address_id, own AS usual FROM calls WHERE own IS NOT NULL GROUP BY address_id, own
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY count(*) DESC, own) = 1
), placed AS (SELECT *, coalesce(own, usual) AS spot FROM calls LEFT JOIN addresses USING (address_id)),
left_layer AS (SELECT buffer_id AS id, shape.srid, shape FROM project_buffers),
right_layer AS (
    SELECT request_id AS id, 2913 AS srid, 0 AS reach,
        {'kind': 'point', 'srid': 2913, 'paths': [[spot]]} AS shape
    FROM placed WHERE spot IS NOT NULL
), met AS (SELECT right_id AS request_id, count(*) AS buffers FROM $shape_pairs WHERE meets GROUP BY ALL)
SELECT request_id,
    CASE WHEN own IS NOT NULL THEN 'kept' WHEN spot IS NOT NULL THEN 'repaired' ELSE 'unplaced' END AS status,
    spot.x, spot.y, CASE WHEN spot IS NOT NULL THEN coalesce(buffers, 0) END AS buffer_count
FROM placed LEFT JOIN met USING (request_id)
