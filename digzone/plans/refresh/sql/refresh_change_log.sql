WITH versions AS (
    SELECT * EXCLUDE (shape, edited_at), false AS is_new FROM project_buffers
    UNION ALL BY NAME SELECT *, true AS is_new FROM $refresh_project_buffers
), dated AS (
    SELECT * EXCLUDE (project_id, project_type) REPLACE (
        strftime(anticipated_design_start, '%Y-%m-%d %H:%M:%S.%f') AS anticipated_design_start,
        strftime(anticipated_construction_start, '%Y-%m-%d %H:%M:%S.%f')
            AS anticipated_construction_start)
    FROM versions
), cells AS (
    FROM (SELECT buffer_id, is_new, COLUMNS(* EXCLUDE (buffer_id, is_new))::VARCHAR FROM dated)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (buffer_id, is_new))))
)
SELECT buffer_id, column_name,
    max(value) FILTER (NOT is_new) AS old_value, max(value) FILTER (is_new) AS new_value
FROM cells GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value
