SELECT buffer_id, network, line_id, edges_meet AS meets_edge
FROM project_buffers
LEFT JOIN ($buffer_features JOIN $all_pipes USING (layer, feature_id)) USING (buffer_id)
