SELECT s.network, structure_id, max(i.diameter_in) AS widest_in, max(o.diameter_in) AS widest_out,
    count(DISTINCT buffer_id) AS buffer_count
FROM $all_structures s LEFT JOIN $buffer_features USING (layer, feature_id)
JOIN $all_pipes i ON i.network = s.network AND i.downstream_structure_id = structure_id
JOIN $all_pipes o ON o.network = s.network AND o.upstream_structure_id = structure_id
GROUP BY ALL HAVING widest_out < widest_in
