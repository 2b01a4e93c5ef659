WITH affected AS (
    SELECT project_id FROM project_buffers
    WHERE edited_at > TIMESTAMP '2023-12-15' OR buffer_id IN (
        SELECT buffer_id FROM $buffer_features
        JOIN sani_inspections ON layer = 'sani_inspections' AND feature_id = inspection_id
        WHERE loaded_at > TIMESTAMP '2023-12-15'
            OR inspection_date >= TIMESTAMP '2018-12-15' AND inspection_date < TIMESTAMP '2019-01-15')
), marked AS (
    SELECT *, coalesce(project_id IN (FROM affected), false) AS refreshed FROM project_buffers
)
SELECT buffer_id, refreshed, sani_max_quick_rating, sani_no_inspection_count,
    sani_observed_iandi_count, sani_structural_defect_count
FROM marked WHERE NOT refreshed
UNION ALL BY NAME
SELECT s.*, refreshed FROM marked JOIN $sani_inspection_summary s USING (buffer_id) WHERE refreshed
