WITH pairs AS (
    SELECT * FROM $buffer_features WHERE layer = 'sani_lines'
), pooled AS (
    SELECT project_id,
        count(feature_id) AS sani_line_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.sani_line_count, p.sani_line_count)
        AS sani_line_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
