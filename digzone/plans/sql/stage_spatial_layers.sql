WITH stored AS (
    SELECT 'project_buffers' AS layer, false AS relabelled, shape FROM project_buffers
    UNION ALL SELECT 'sani_lines', false, shape FROM sani_lines
    UNION ALL SELECT 'storm_lines', false, shape FROM storm_lines
    UNION ALL SELECT 'sani_structures', false, shape FROM sani_structures
    UNION ALL SELECT 'storm_structures', false, shape FROM storm_structures
    UNION ALL SELECT 'sani_inspections', true, shape FROM sani_inspections
    UNION ALL SELECT 'storm_inspections', true, shape FROM storm_inspections
    UNION ALL SELECT 'project_boundaries', true, shape FROM project_boundaries
    UNION ALL SELECT 'work_requests', true, shape FROM work_requests
    UNION ALL SELECT 'priority_lines', true, shape FROM priority_lines
), judged AS (
    SELECT *, shape IS NOT NULL AND shape.srid IS DISTINCT FROM 2913 AS is_foreign,
        CASE WHEN shape IS NULL THEN 'null_shape' WHEN $shape_is_void THEN 'void_shape'
            WHEN is_foreign AND NOT relabelled THEN 'foreign_srid' ELSE 'ok' END AS status,
        CASE WHEN NOT $shape_is_void THEN flatten(shape.paths) END AS vertices
    FROM stored
)
SELECT layer, status, count(*) AS row_count,
    count(*) FILTER (relabelled AND is_foreign) AS relabelled_count,
    min(list_min([v.x FOR v IN vertices])) AS min_x, min(list_min([v.y FOR v IN vertices])) AS min_y,
    max(list_max([v.x FOR v IN vertices])) AS max_x, max(list_max([v.y FOR v IN vertices])) AS max_y
FROM judged GROUP BY layer, status
