WITH left_layer AS (SELECT conduit_id AS id, 2913 AS srid, shape FROM priority_lines),
right_layer AS (SELECT DISTINCT boundary_id AS id, 2913 AS srid, shape, 0 AS reach FROM $capital_outlines)
SELECT conduit_id, $shape_length AS length_ft
FROM priority_lines
WHERE rtrim(priority, ' ') = 'HIGH'
    AND conduit_id NOT IN (SELECT left_id FROM $shape_pairs WHERE meets)
    AND conduit_id NOT IN (SELECT feature_id FROM $buffer_features WHERE layer = 'priority_lines')
