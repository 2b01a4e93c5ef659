WITH left_layer AS (SELECT line_id AS id, shape.srid, shape FROM sani_lines),
right_layer AS (SELECT line_id AS id, shape.srid, shape, 0 AS reach FROM storm_lines),
met AS (FROM $buffer_features)
SELECT left_id AS sani_line_id, right_id AS storm_line_id, (
    SELECT count(*) FROM met a JOIN met b USING (buffer_id)
    WHERE a.layer = 'sani_lines' AND a.feature_id = left_id
        AND b.layer = 'storm_lines' AND b.feature_id = right_id
) AS buffer_count
FROM $shape_pairs WHERE meets
