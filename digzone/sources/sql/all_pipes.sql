-- The pipes of both networks with their length and labels.
SELECT *, network || '_lines' AS layer, line_id AS feature_id, $shape_length AS length_ft,
    coalesce(nullif(rtrim(maintenance, ' '), ''), 'Unknown') AS maintenance_label,
    coalesce(nullif(rtrim(material, ' '), ''), 'UNK') AS material_label
FROM (
    SELECT 'sani' AS network, * FROM sani_lines
    UNION ALL BY NAME SELECT 'storm' AS network, * FROM storm_lines
)
