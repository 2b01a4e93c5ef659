SELECT list_name, project_id, project_name, anticipated_design_start_date,
    anticipated_construction_start_date, modified_at
FROM (SELECT * REPLACE (rtrim(list_name, ' ') AS list_name) FROM project_lists)
WHERE project_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY list_name, project_id
    ORDER BY modified_at DESC NULLS LAST, project_name DESC NULLS LAST,
        anticipated_design_start_date DESC NULLS LAST,
        anticipated_construction_start_date DESC NULLS LAST) = 1
