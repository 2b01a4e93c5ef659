WITH pairs AS (
    SELECT * FROM $buffer_features
    JOIN sani_inspections ON layer = 'sani_inspections' AND feature_id = inspection_id
), pooled AS (
    SELECT project_id,
        coalesce(max(quick_rating), '0000') AS sani_max_quick_rating,
        count(*) FILTER (inspection_date IS NULL OR inspection_date < TIMESTAMP '2019-01-15')
            AS sani_no_inspection_count,
        coalesce(sum(ini_observation_count), 0)::BIGINT AS sani_observed_iandi_count,
        coalesce(sum(structural_observation_count), 0)::BIGINT AS sani_structural_defect_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.sani_max_quick_rating, p.sani_max_quick_rating)
        AS sani_max_quick_rating,
    if(project_id IS NULL, b.sani_no_inspection_count, p.sani_no_inspection_count)
        AS sani_no_inspection_count,
    if(project_id IS NULL, b.sani_observed_iandi_count, p.sani_observed_iandi_count)
        AS sani_observed_iandi_count,
    if(project_id IS NULL, b.sani_structural_defect_count, p.sani_structural_defect_count)
        AS sani_structural_defect_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
