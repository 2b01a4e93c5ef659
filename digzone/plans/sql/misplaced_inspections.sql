WITH left_layer AS (
    -- Shapes are compared only within one SRID, so the pipe is made a part of it.
    SELECT struct_pack(network, inspection_id) AS id, network || ' ' || line_id || ' 2913' AS srid, shape
    FROM $all_inspections JOIN $all_features ON layer = network || '_inspections'
        AND feature_id = inspection_id
), right_layer AS (
    SELECT struct_pack(network, line_id) AS id, network || ' ' || line_id || ' ' || shape.srid AS srid,
        shape, 'Infinity'::DOUBLE AS reach
    FROM $all_pipes
)
SELECT network, inspection_id, line_id,
    CASE WHEN line_id IS NULL THEN 'no_pipe' WHEN feature_id IS NULL THEN 'unknown_pipe'
        WHEN distance IS NULL THEN 'not_comparable' WHEN round(distance, 6) > 10 THEN 'apart'
    END AS problem,
    distance AS distance_ft
FROM $all_inspections LEFT JOIN $all_pipes USING (network, line_id)
LEFT JOIN $shape_pairs ON left_id = struct_pack(network, inspection_id)
WHERE problem IS NOT NULL
