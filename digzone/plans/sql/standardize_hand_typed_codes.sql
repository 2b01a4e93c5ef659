WITH cells(table_name, column_name, stored_value) AS (
    SELECT 'project_buffers', 'project_type', project_type FROM project_buffers
    UNION ALL SELECT 'project_registry', 'is_capital_project', is_capital_project FROM project_registry
    UNION ALL SELECT layer, 'maintenance', maintenance FROM $all_pipes
    UNION ALL SELECT layer, 'material', material FROM $all_pipes
    UNION ALL SELECT 'sani_lines', 'line_type', line_type FROM sani_lines
    UNION ALL SELECT layer, 'structure_type', structure_type FROM $all_structures
    UNION ALL SELECT 'work_requests', 'line_of_business', line_of_business FROM work_requests
    UNION ALL SELECT 'priority_lines', 'priority', priority FROM priority_lines
), sought(column_name, spelling) AS (VALUES
    ('project_type', 'County'), ('project_type', 'High Priority Storm'), ('is_capital_project', 'Y'),
    ('line_type', 'Force Main'), ('structure_type', 'Pump Station'), ('line_of_business', 'Sanitary'),
    ('line_of_business', 'Storm'), ('priority', 'HIGH'), ('priority', 'LOW')
), standards AS (
    SELECT column_name, spelling FROM (
        SELECT column_name, trim(stored_value, ' ') AS spelling, count(*) AS votes FROM cells GROUP BY ALL
        UNION ALL SELECT *, NULL FROM sought)
    QUALIFY row_number() OVER (
        PARTITION BY column_name, lower(spelling) ORDER BY votes DESC NULLS FIRST, spelling) = 1
)
SELECT table_name, c.column_name, stored_value, spelling AS standard_value, count(*) AS row_count
FROM cells c LEFT JOIN standards s
    ON c.column_name = s.column_name AND lower(trim(stored_value, ' ')) = lower(spelling)
GROUP BY ALL
