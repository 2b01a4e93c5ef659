WITH left_layer AS (SELECT buffer_id AS id, shape.srid, shape FROM project_buffers),
right_layer AS (
    SELECT structure_id AS id, shape.srid, shape, 'Infinity'::DOUBLE AS reach FROM sani_structures
    WHERE rtrim(structure_type, ' ') = 'Pump Station'
)
SELECT left_id AS buffer_id,
    row_number() OVER (PARTITION BY left_id ORDER BY round(distance, 6), right_id)::INT AS nearness_rank,
    right_id AS structure_id, distance AS distance_ft
FROM $shape_pairs QUALIFY nearness_rank <= 3
