-- Each feature of the nine layers once, with the SRID that a refresh gives it.
SELECT 'sani_lines' AS layer, line_id AS feature_id, shape.srid, shape FROM sani_lines
UNION ALL SELECT 'storm_lines', line_id, shape.srid, shape FROM storm_lines
UNION ALL SELECT 'sani_structures', structure_id, shape.srid, shape FROM sani_structures
UNION ALL SELECT 'storm_structures', structure_id, shape.srid, shape FROM storm_structures
UNION ALL SELECT DISTINCT 'sani_inspections', inspection_id, 2913, shape FROM sani_inspections
UNION ALL SELECT DISTINCT 'storm_inspections', inspection_id, 2913, shape FROM storm_inspections
UNION ALL SELECT DISTINCT 'work_requests', request_id, 2913, shape FROM work_requests
UNION ALL SELECT 'project_boundaries', boundary_id, 2913, shape FROM project_boundaries
UNION ALL SELECT 'priority_lines', conduit_id, 2913, shape FROM priority_lines
