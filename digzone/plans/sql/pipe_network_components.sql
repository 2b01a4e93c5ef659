WITH ends AS (
    SELECT struct_pack(network, line_id) AS id, network,
        unnest([upstream_structure_id, downstream_structure_id]) AS structure_id
    FROM $all_pipes
), nodes AS (
    SELECT DISTINCT id FROM ends
), links AS MATERIALIZED (
    SELECT a.id AS left_id, b.id AS right_id FROM ends a JOIN ends b USING (network, structure_id)
)
SELECT id.network, id.line_id, label.line_id AS component_id,
    count(*) OVER (PARTITION BY label) AS component_pipes
FROM $least_connected
