WITH met AS (FROM $buffer_features),
pairs AS (
    SELECT project_id, layer, loaded_at, dated FROM project_buffers JOIN met USING (buffer_id) JOIN (
        SELECT 'work_requests' AS layer, request_id AS feature_id, loaded_at, request_date AS dated
        FROM work_requests
        UNION ALL SELECT 'sani_inspections', inspection_id, loaded_at, inspection_date
        FROM sani_inspections
    ) USING (layer, feature_id)
), calendar AS (
    SELECT DISTINCT project_id,
        last_day(DATE '2020-01-01' + to_months(unnest(range(48))::INT))::TIMESTAMP AS as_of
    FROM project_buffers WHERE project_id IS NOT NULL
)
SELECT c.project_id, as_of,
    count(*) FILTER (layer = 'work_requests' AND dated > as_of - INTERVAL 5 YEAR) AS recent_call_count,
    count(*) FILTER (layer = 'sani_inspections' AND (dated IS NULL OR dated < as_of - INTERVAL 5 YEAR))
        AS stale_inspection_count
FROM calendar c LEFT JOIN pairs p ON p.project_id = c.project_id AND loaded_at <= as_of
GROUP BY ALL
