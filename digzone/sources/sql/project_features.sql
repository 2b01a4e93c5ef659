-- Each project with each feature that one of its buffers meets.
SELECT DISTINCT project_id, project_type, layer, feature_id
FROM $project_members JOIN $buffer_features USING (buffer_id)
