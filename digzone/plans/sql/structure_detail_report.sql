SELECT project_id, project_type, s.network, structure_id, structure_type,
    count(*) FILTER (downstream_structure_id = structure_id) AS pipes_in,
    count(*) FILTER (upstream_structure_id = structure_id) AS pipes_out,
    max(diameter_in) AS max_diameter_in
FROM $project_features JOIN $all_structures s USING (layer, feature_id)
LEFT JOIN $all_pipes p
    ON p.network = s.network AND structure_id IN (upstream_structure_id, downstream_structure_id)
GROUP BY ALL
