WITH ends AS (
    SELECT network, line_id, if($shape_is_void, NULL, shape.srid) AS srid,
        unnest(['upstream', 'downstream']) AS pipe_end,
        unnest([upstream_structure_id, downstream_structure_id]) AS structure_id,
        unnest([flatten(shape.paths)[1], flatten(shape.paths)[-1]]) AS vertex
    FROM $all_pipes
), left_layer AS (
    -- Shapes are compared only within one SRID, so the structure is made a part of it.
    SELECT struct_pack(network, line_id, pipe_end) AS id,
        network || ' ' || structure_id || ' ' || srid AS srid,
        {'kind': 'point', 'paths': [[vertex]]} AS shape
    FROM ends
), right_layer AS (
    SELECT struct_pack(network, structure_id) AS id,
        network || ' ' || structure_id || ' ' || shape.srid AS srid, shape, 'Infinity'::DOUBLE AS reach
    FROM $all_structures
)
SELECT network, line_id, pipe_end, structure_id,
    CASE WHEN structure_id IS NULL THEN 'no_reference' WHEN feature_id IS NULL THEN 'unknown_structure'
        WHEN distance IS NULL THEN 'not_comparable' WHEN distance > 1 THEN 'gap' END AS problem,
    distance AS gap_ft
FROM ends LEFT JOIN $all_structures USING (network, structure_id)
LEFT JOIN $shape_pairs ON left_id = struct_pack(network, line_id, pipe_end)
WHERE problem IS NOT NULL
