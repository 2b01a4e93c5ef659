WITH pairs AS (
    SELECT * FROM $buffer_features JOIN $capital_outlines USING (layer, feature_id)
), pooled AS (
    SELECT project_id,
        count(feature_id) AS cip_project_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.cip_project_count, p.cip_project_count)
        AS cip_project_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
