WITH signs AS (
    SELECT 'sani_inspections' AS layer, inspection_id AS feature_id FROM sani_inspections
    WHERE left(quick_rating, 1) IN ('4', '5')
    UNION SELECT 'priority_lines', conduit_id FROM priority_lines WHERE rtrim(priority, ' ') = 'HIGH'
    UNION SELECT 'work_requests', request_id FROM work_requests
    WHERE request_date > TIMESTAMP '2019-01-15'
), counts AS (
    SELECT project_id, project_type,
        count(*) FILTER (layer = 'sani_inspections') AS severe_inspections,
        count(*) FILTER (layer = 'priority_lines') AS high_conduits,
        count(*) FILTER (layer = 'work_requests') AS recent_calls
    FROM (SELECT DISTINCT project_id, project_type FROM $project_members)
    LEFT JOIN ($project_features JOIN signs USING (layer, feature_id)) USING (project_id, project_type)
    GROUP BY ALL
)
SELECT project_type, project_id,
    row_number() OVER (PARTITION BY project_type
        ORDER BY severe_inspections DESC, high_conduits DESC, recent_calls DESC, project_id
    )::INT AS need_rank,
    severe_inspections, high_conduits, recent_calls
FROM counts QUALIFY need_rank <= 20
