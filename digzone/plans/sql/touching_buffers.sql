-- Each pair of buffers that meet, both ways round.
WITH left_layer AS (SELECT buffer_id AS id, shape.srid, shape FROM project_buffers),
right_layer AS (SELECT *, 0 AS reach FROM left_layer)
SELECT left_id, right_id FROM $shape_pairs WHERE meets
