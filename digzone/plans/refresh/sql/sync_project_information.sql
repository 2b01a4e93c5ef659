WITH entries AS (
    SELECT * REPLACE (rtrim(list_name, ' ') AS list_name) FROM project_lists
), winners AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY list_name, project_id
        ORDER BY project_name DESC NULLS LAST, anticipated_design_start_date DESC NULLS LAST,
            anticipated_construction_start_date DESC NULLS LAST) = 1
)
SELECT buffer_id,
    if(list_name IS NULL, b.project_name, w.project_name) AS project_name,
    if(list_name = 'county', anticipated_design_start_date, anticipated_design_start)
        AS anticipated_design_start,
    if(list_name = 'county', anticipated_construction_start_date, anticipated_construction_start)
        AS anticipated_construction_start
FROM project_buffers b
LEFT JOIN winners w ON w.project_id = b.project_id AND list_name =
    CASE rtrim(project_type, ' ') WHEN 'County' THEN 'county' WHEN 'High Priority Storm' THEN 'storm' END
