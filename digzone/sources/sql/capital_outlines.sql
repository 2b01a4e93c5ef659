-- Each project outline once for every registry row that flags it as capital.
SELECT b.*, 'project_boundaries' AS layer, boundary_id AS feature_id
FROM project_boundaries b JOIN project_registry USING (universal_project_id)
WHERE rtrim(is_capital_project, ' ') = 'Y'
