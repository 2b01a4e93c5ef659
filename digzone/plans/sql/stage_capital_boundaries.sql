SELECT boundary_id, universal_project_id, if(shape IS NULL, NULL, 2913) AS srid,
    coalesce(len([v FOR v IN flatten(shape.paths) IF v IS NOT NULL]), 0)::INT AS vertex_count
FROM $capital_outlines
