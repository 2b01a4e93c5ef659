SELECT buffer_id, network, structure_id, edges_meet AS on_edge
FROM project_buffers
LEFT JOIN ($buffer_features JOIN $all_structures USING (layer, feature_id)) USING (buffer_id)
