-- For each of nodes(id), the least id connected with it by links(left_id, right_id), which holds
-- every link both ways round.
WITH RECURSIVE labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT right_id, min(changed.label) FROM labels changed
    JOIN links ON left_id = changed.id JOIN recurring.labels known ON known.id = right_id
    WHERE changed.label < known.label GROUP BY right_id
)
SELECT * FROM labels
