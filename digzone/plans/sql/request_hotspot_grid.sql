WITH cells AS (
    SELECT floor(flatten(shape.paths)[1].x / 500)::BIGINT AS cell_x,
        floor(flatten(shape.paths)[1].y / 500)::BIGINT AS cell_y,
        count(DISTINCT request_id) AS call_count, count(DISTINCT address_id) AS address_count
    FROM work_requests WHERE request_date > TIMESTAMP '2019-01-15' AND NOT $shape_is_void GROUP BY 1, 2
), left_layer AS (
    SELECT [cell_x, cell_y] AS id, 2913 AS srid, {'kind': 'polygon', 'paths': [[
        {'x': (cell_x + corner[1]) * 500::DOUBLE, 'y': (cell_y + corner[2]) * 500::DOUBLE}
        FOR corner IN [[0, 0], [1, 0], [1, 1], [0, 1]]
    ]]} AS shape
    FROM cells
), right_layer AS (
    SELECT buffer_id AS id, shape.srid, shape, 0 AS reach FROM project_buffers
)
SELECT *,
    (
        SELECT sum(call_count)::BIGINT FROM cells n
        WHERE abs(n.cell_x - c.cell_x) <= 1 AND abs(n.cell_y - c.cell_y) <= 1
    ) AS nearby_calls,
    [cell_x, cell_y] IN (SELECT left_id FROM $shape_pairs WHERE meets) AS planned
FROM cells c
