WITH left_layer AS (
    SELECT DISTINCT request_id AS id, 2913 AS srid, shape, rtrim(line_of_business, ' ') AS line
    FROM work_requests
), right_layer AS (
    SELECT struct_pack(network, line_id) AS id, shape.srid, shape, 201 AS reach FROM $all_pipes
)
SELECT id AS request_id, right_id.network, right_id.line_id, distance AS distance_ft
FROM left_layer LEFT JOIN $shape_pairs ON left_id = id AND round(distance, 6) <= 200
    AND right_id.network =
        CASE line WHEN 'Sanitary' THEN 'sani' WHEN 'Storm' THEN 'storm' ELSE right_id.network END
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(distance, 6), right_id) = 1
