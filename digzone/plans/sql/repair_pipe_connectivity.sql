WITH ends AS (
    SELECT network, line_id, if($shape_is_void, NULL, shape.srid) AS srid,
        unnest([true, false]) AS is_upstream,
        unnest([upstream_structure_id, downstream_structure_id]) AS structure_id,
        unnest([downstream_structure_id, upstream_structure_id]) AS opposite_id,
        unnest([flatten(shape.paths)[1], flatten(shape.paths)[-1]]) AS vertex
    FROM $all_pipes
), left_layer AS (
    -- Shapes are compared only within one SRID, so the network is made a part of it.
    SELECT struct_pack(network, line_id, is_upstream) AS id, network || ' ' || srid AS srid,
        {'kind': 'point', 'paths': [[vertex]]} AS shape
    FROM ends
), right_layer AS (
    SELECT struct_pack(network, structure_id) AS id, network || ' ' || shape.srid AS srid, shape,
        11::DOUBLE AS reach
    FROM $all_structures
), fits AS (
    SELECT left_id,
        list(right_id.structure_id ORDER BY round(distance, 6), right_id.structure_id) AS fitting
    FROM $shape_pairs
    WHERE round(distance, 6) <= 10
    GROUP BY left_id
), judged AS (
    SELECT network, line_id, is_upstream, structure_id, opposite_id, feature_id IS NULL AS is_open,
        if(feature_id IS NULL, fitting[1], NULL) AS filled_id,
        bool_and(coalesce(list_contains(fitting, opposite_id) AND NOT list_contains(fitting, structure_id), false))
            OVER (PARTITION BY network, line_id) AS swapped
    FROM ends LEFT JOIN $all_structures USING (network, structure_id)
    LEFT JOIN fits ON left_id = struct_pack(network, line_id, is_upstream)
)
SELECT network, line_id,
    max(if(swapped, opposite_id, coalesce(filled_id, structure_id))) FILTER (is_upstream)
        AS upstream_structure_id,
    max(if(swapped, opposite_id, coalesce(filled_id, structure_id))) FILTER (NOT is_upstream)
        AS downstream_structure_id,
    swapped, count(filled_id)::INTEGER AS filled_ends,
    count(*) FILTER (is_open AND filled_id IS NULL)::INTEGER AS open_ends
FROM judged
GROUP BY network, line_id, swapped
