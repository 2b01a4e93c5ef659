WITH met AS (FROM $buffer_features),
stations AS (SELECT structure_id FROM sani_structures WHERE rtrim(structure_type, ' ') = 'Pump Station'),
mains AS (SELECT line_id FROM sani_lines WHERE rtrim(line_type, ' ') = 'Force Main')
SELECT buffer_id,
    CASE WHEN NOT EXISTS (FROM stations) THEN has_pump_station
        WHEN buffer_id IN (
            SELECT buffer_id FROM met WHERE layer = 'sani_structures' AND feature_id IN (FROM stations)
        ) THEN 'Yes' ELSE 'No' END AS has_pump_station,
    CASE WHEN NOT EXISTS (FROM mains) THEN has_force_main
        WHEN buffer_id IN (
            SELECT buffer_id FROM met WHERE layer = 'sani_lines' AND feature_id IN (FROM mains)
        ) THEN 'Yes' ELSE 'No' END AS has_force_main
FROM project_buffers
