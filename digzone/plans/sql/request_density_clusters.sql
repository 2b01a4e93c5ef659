WITH calls AS (
    SELECT DISTINCT request_id AS id, flatten(shape.paths)[1].x AS x, flatten(shape.paths)[1].y AS y
    FROM work_requests WHERE request_date > TIMESTAMP '2019-01-15' AND NOT $shape_is_void
), neighbours AS MATERIALIZED (
    SELECT a.id AS left_id, b.id AS right_id FROM calls a
    JOIN calls b ON b.x BETWEEN a.x - 100 AND a.x + 100 AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 10000
), nodes AS (
    SELECT left_id AS id FROM neighbours GROUP BY left_id HAVING count(*) >= 10
), links AS MATERIALIZED (
    SELECT * FROM neighbours WHERE left_id IN (FROM nodes) AND right_id IN (FROM nodes)
)
SELECT left_id AS request_id, count(*) >= 10 AS is_core, min(label) AS cluster_id
FROM neighbours LEFT JOIN $least_connected ON id = right_id GROUP BY left_id
