-- Each buffer with each feature that it meets.
WITH left_layer AS (SELECT buffer_id AS id, shape.srid, shape FROM project_buffers),
right_layer AS (SELECT struct_pack(layer, feature_id) AS id, srid, shape, 0 AS reach FROM $all_features)
SELECT left_id AS buffer_id, right_id.layer, right_id.feature_id, edges_meet
FROM $shape_pairs WHERE meets
