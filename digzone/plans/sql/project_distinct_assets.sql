WITH counts AS (
    SELECT project_id, project_type,
        count(*) FILTER (f.layer = 'sani_lines') AS sani_pipes,
        count(*) FILTER (f.layer = 'storm_lines') AS storm_pipes,
        count(*) FILTER (f.layer = 'sani_structures') AS sani_structures,
        count(*) FILTER (f.layer = 'storm_structures') AS storm_structures,
        count(DISTINCT universal_project_id) AS capital_projects,
        count(DISTINCT request_id) FILTER (request_date > TIMESTAMP '2019-01-15') AS recent_calls
    FROM (SELECT DISTINCT project_id, project_type FROM $project_members)
    LEFT JOIN $project_features f USING (project_id, project_type)
    LEFT JOIN $capital_outlines USING (layer, feature_id)
    LEFT JOIN work_requests ON f.layer = 'work_requests' AND f.feature_id = request_id
    GROUP BY ALL
)
SELECT *
FROM (SELECT project_id, project_type, count(*) AS buffer_count FROM $project_members GROUP BY ALL)
JOIN counts USING (project_id, project_type)
