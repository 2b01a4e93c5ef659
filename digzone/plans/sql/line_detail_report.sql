SELECT project_id, project_type, network, line_id, maintenance_label AS maintenance,
    material_label AS material, length_ft, coalesce(inspection_count, 0) AS inspection_count,
    last_inspection_date, last_quick_rating
FROM $project_features JOIN $all_pipes USING (layer, feature_id)
LEFT JOIN $stream_pipe_latest_condition USING (network, line_id)
