WITH left_layer AS (SELECT buffer_id AS id, shape.srid, shape FROM project_buffers),
right_layer AS (SELECT struct_pack(network, line_id) AS id, shape.srid, shape, 51 AS reach FROM $all_pipes)
SELECT left_id AS buffer_id, right_id.network, right_id.line_id, distance AS distance_ft
FROM $shape_pairs WHERE NOT meets AND round(distance, 6) <= 50
