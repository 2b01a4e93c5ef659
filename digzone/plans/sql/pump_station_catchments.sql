WITH RECURSIVE reached AS (
    SELECT structure_id, structure_id AS above FROM sani_structures
    WHERE rtrim(structure_type, ' ') = 'Pump Station'
    UNION
    SELECT structure_id, upstream_structure_id
    FROM reached JOIN sani_lines ON downstream_structure_id = above
)
SELECT structure_id, count(line_id) AS upstream_pipes, coalesce(sum($shape_length), 0) AS upstream_ft
FROM reached LEFT JOIN sani_lines ON downstream_structure_id = above GROUP BY structure_id
