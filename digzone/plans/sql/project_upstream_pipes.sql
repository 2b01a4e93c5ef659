WITH RECURSIVE touched AS MATERIALIZED (
    SELECT project_id, project_type, feature_id AS line_id FROM $project_features
    WHERE layer = 'sani_lines'
), reached AS (
    SELECT * FROM touched
    UNION
    SELECT project_id, project_type, feeder.line_id FROM reached JOIN sani_lines fed USING (line_id)
    JOIN sani_lines feeder ON feeder.downstream_structure_id = fed.upstream_structure_id
), pipes AS (
    SELECT r.*, t.line_id IS NOT NULL AS is_touched, $shape_length AS feet
    FROM reached r JOIN sani_lines USING (line_id)
    LEFT JOIN touched t USING (project_id, project_type, line_id)
)
SELECT project_id, project_type, count(*) FILTER (is_touched) AS touched_pipes,
    count(*) FILTER (NOT is_touched) AS upstream_pipes,
    coalesce(sum(feet) FILTER (NOT is_touched), 0) AS upstream_ft
FROM (SELECT DISTINCT project_id, project_type FROM $project_members)
LEFT JOIN pipes USING (project_id, project_type) GROUP BY ALL
