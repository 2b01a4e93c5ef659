-- The buffers that name a project in full.
SELECT project_id, rtrim(project_type, ' ') AS project_type, buffer_id
FROM project_buffers WHERE project_id IS NOT NULL AND project_type IS NOT NULL
