WITH buffers AS (
    SELECT project_id, CASE rtrim(project_type, ' ')
        WHEN 'County' THEN 'county' WHEN 'High Priority Storm' THEN 'storm' END AS list_name
    FROM project_buffers
), buffer_side AS (
    SELECT list_name, project_id, count(*) AS buffers FROM buffers GROUP BY ALL
), list_side AS (
    SELECT rtrim(list_name, ' ') AS list_name, project_id, count(*) AS list_rows,
        count(DISTINCT [project_name]) AS names,
        count(DISTINCT (anticipated_design_start_date, anticipated_construction_start_date)) AS dates
    FROM project_lists GROUP BY 1, 2
), entries AS (
    SELECT * FROM buffer_side FULL JOIN list_side USING (list_name, project_id)
)
SELECT list_name, project_id, coalesce(e.buffers, 0) AS buffer_count,
    coalesce(list_rows, 0) AS list_row_count,
    CASE WHEN e.buffers IS NULL THEN 'no_buffer' WHEN list_rows IS NULL THEN 'not_listed'
        WHEN names > 1 OR list_name = 'county' AND dates > 1 THEN 'conflict' ELSE 'ok' END AS status,
    EXISTS (
        FROM buffers b WHERE b.project_id = e.project_id AND b.list_name IS DISTINCT FROM e.list_name
    ) AS id_shared
FROM entries e WHERE list_name IN ('county', 'storm') AND project_id IS NOT NULL
