WITH pairs AS (
    SELECT * FROM $buffer_features WHERE layer = 'sani_structures'
), pooled AS (
    SELECT project_id,
        count(feature_id) AS sani_structure_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.sani_structure_count, p.sani_structure_count)
        AS sani_structure_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
