WITH pairs AS (
    SELECT * FROM $buffer_features WHERE layer = 'storm_structures'
), pooled AS (
    SELECT project_id,
        count(feature_id) AS storm_structure_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.storm_structure_count, p.storm_structure_count)
        AS storm_structure_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
