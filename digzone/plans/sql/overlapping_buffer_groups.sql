WITH nodes AS (SELECT buffer_id AS id FROM project_buffers),
links AS MATERIALIZED $touching_buffers
SELECT buffer_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size,
    count(DISTINCT project_id) OVER (PARTITION BY label) AS project_id_count
FROM project_buffers JOIN $least_connected ON id = buffer_id
