WITH left_layer AS (SELECT boundary_id AS id, 2913 AS srid, shape FROM project_boundaries),
right_layer AS (SELECT DISTINCT request_id AS id, 2913 AS srid, shape, 0 AS reach FROM work_requests),
calls AS (
    SELECT DISTINCT universal_project_id, request_id, request_date FROM $shape_pairs
    JOIN project_boundaries ON boundary_id = left_id JOIN work_requests ON request_id = right_id
    WHERE meets
), capital AS (
    SELECT universal_project_id, min(start_date) AS start_date, max(finish_date) AS finish_date
    FROM project_registry
    WHERE universal_project_id IS NOT NULL AND rtrim(is_capital_project, ' ') = 'Y' GROUP BY ALL
)
SELECT universal_project_id, start_date, finish_date,
    count(*) FILTER (request_date >= start_date - INTERVAL 365 DAY AND request_date < start_date)
        AS calls_before,
    count(*) FILTER (request_date > finish_date AND request_date <= finish_date + INTERVAL 365 DAY)
        AS calls_after
FROM capital LEFT JOIN calls USING (universal_project_id)
WHERE start_date <= finish_date AND finish_date <= TIMESTAMP '2023-01-15' GROUP BY ALL
