WITH edits AS (
    SELECT rtrim(list_name, ' ') AS list_name, project_id, modified_at, project_name,
        anticipated_design_start_date AS design, anticipated_construction_start_date AS building
    FROM project_lists
    WHERE project_id IS NOT NULL AND modified_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rtrim(list_name, ' '), project_id, modified_at
        ORDER BY project_name DESC NULLS LAST, design DESC NULLS LAST, building DESC NULLS LAST) = 1
), versions AS (
    FROM edits
    WINDOW entry AS (PARTITION BY list_name, project_id ORDER BY modified_at)
    QUALIFY row_number() OVER entry = 1
        OR project_name IS DISTINCT FROM lag(project_name) OVER entry
        OR design IS DISTINCT FROM lag(design) OVER entry
        OR building IS DISTINCT FROM lag(building) OVER entry
)
SELECT list_name, project_id, (row_number() OVER entry)::INTEGER AS version_number,
    modified_at AS valid_from, lead(modified_at) OVER entry AS valid_to, project_name,
    design AS anticipated_design_start_date, building AS anticipated_construction_start_date,
    (building::DATE - lag(building::DATE) OVER entry)::INTEGER AS slip_days
FROM versions
WINDOW entry AS (PARTITION BY list_name, project_id ORDER BY modified_at)
