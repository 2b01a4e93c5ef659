-- The structures of both networks.
SELECT *, network || '_structures' AS layer, structure_id AS feature_id
FROM (SELECT 'sani' AS network, * FROM sani_structures UNION ALL SELECT 'storm', * FROM storm_structures)
