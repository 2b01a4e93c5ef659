WITH left_layer AS (
    SELECT {'buffer_id': buffer_id, 'srid': shape.srid} AS id, 2913 AS srid, shape FROM project_buffers
), right_layer AS (
    SELECT struct_pack(layer, feature_id, f.srid) AS id, 2913 AS srid, shape, 0 AS reach
    FROM $all_features f
), repeated AS (
    SELECT 'sani_inspections' AS layer, inspection_id AS feature_id FROM sani_inspections
    UNION ALL SELECT 'storm_inspections', inspection_id FROM storm_inspections
    UNION ALL SELECT 'work_requests', request_id FROM work_requests
)
SELECT left_id.buffer_id, right_id.layer,
    count(*) FILTER (left_id.srid = right_id.srid) AS matched_count,
    count(*) - matched_count AS missed_count
FROM $shape_pairs LEFT JOIN repeated r ON r.layer = right_id.layer AND r.feature_id = right_id.feature_id
WHERE meets GROUP BY 1, 2 HAVING missed_count > 0
