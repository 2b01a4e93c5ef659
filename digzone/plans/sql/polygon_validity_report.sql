WITH polygons AS (
    SELECT *, [path FOR path IN shape.paths IF len(path) > 0] AS rings FROM (
        SELECT 'project_buffers' AS layer, buffer_id AS feature_id, shape FROM project_buffers
        UNION ALL SELECT 'project_boundaries', boundary_id, shape FROM project_boundaries
    ) WHERE shape.kind = 'polygon' AND NOT $shape_is_void
), edges AS (
    SELECT layer, feature_id, s.a.x AS x, s.a.y AS y, s.b.x - s.a.x AS dx, s.b.y - s.a.y AS dy
    FROM (SELECT layer, feature_id, unnest($shape_segments) AS s FROM polygons)
), cuts AS (
    SELECT layer, feature_id, nullif(e.dx * f.dy - e.dy * f.dx, 0) AS determinant,
        ((f.x - e.x) * f.dy - (f.y - e.y) * f.dx) / determinant AS along_e,
        ((f.x - e.x) * e.dy - (f.y - e.y) * e.dx) / determinant AS along_f
    FROM edges e JOIN edges f USING (layer, feature_id)
    WHERE along_e > 0 AND along_e < 1 AND along_f > 0 AND along_f < 1
)
SELECT layer, feature_id, len(rings)::INT AS ring_count, len(flatten(rings))::INT AS vertex_count,
    len([ring FOR ring IN rings IF ring[1] != ring[-1]])::INT AS unclosed_rings,
    len([ring FOR ring IN rings IF len(list_distinct(ring)) < 3])::INT AS short_rings,
    EXISTS (FROM cuts WHERE cuts.layer = p.layer AND cuts.feature_id = p.feature_id) AS edges_cross
FROM polygons p
