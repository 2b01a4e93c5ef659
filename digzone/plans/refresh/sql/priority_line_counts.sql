WITH pairs AS (
    SELECT * FROM $buffer_features
    JOIN priority_lines ON layer = 'priority_lines' AND feature_id = conduit_id
), pooled AS (
    SELECT project_id,
        count(*) FILTER (rtrim(priority, ' ') = 'HIGH') AS pcswmm_hi_priority_line_count,
        count(*) FILTER (rtrim(priority, ' ') = 'LOW') AS pcswmm_lo_priority_line_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.pcswmm_hi_priority_line_count, p.pcswmm_hi_priority_line_count)
        AS pcswmm_hi_priority_line_count,
    if(project_id IS NULL, b.pcswmm_lo_priority_line_count, p.pcswmm_lo_priority_line_count)
        AS pcswmm_lo_priority_line_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
