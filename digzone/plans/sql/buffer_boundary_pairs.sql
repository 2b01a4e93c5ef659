SELECT buffer_id, boundary_id, universal_project_id, edges_meet
FROM project_buffers LEFT JOIN (
    $buffer_features JOIN project_boundaries ON layer = 'project_boundaries' AND feature_id = boundary_id
) USING (buffer_id)
