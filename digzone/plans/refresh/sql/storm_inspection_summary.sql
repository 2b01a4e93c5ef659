WITH pairs AS (
    SELECT * FROM $buffer_features
    JOIN storm_inspections ON layer = 'storm_inspections' AND feature_id = inspection_id
), pooled AS (
    SELECT project_id,
        coalesce(max(quick_rating), '0000') AS storm_max_quick_rating,
        count(*) FILTER (inspection_date IS NULL OR inspection_date < TIMESTAMP '2019-01-15')
            AS storm_no_inspection_count
    FROM project_buffers LEFT JOIN pairs USING (buffer_id) GROUP BY project_id
)
SELECT buffer_id,
    if(project_id IS NULL, b.storm_max_quick_rating, p.storm_max_quick_rating)
        AS storm_max_quick_rating,
    if(project_id IS NULL, b.storm_no_inspection_count, p.storm_no_inspection_count)
        AS storm_no_inspection_count
FROM project_buffers b LEFT JOIN pooled p USING (project_id)
