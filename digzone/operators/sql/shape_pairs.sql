-- How the shapes of left_layer(id, srid, shape) and right_layer(id, srid, shape, reach) relate,
-- for all pairs of one SRID whose bounding boxes are within `reach`.
WITH left_shapes AS (
    SELECT id, srid, shape.kind, $shape_segments AS segments,
        [v.x FOR v IN flatten(shape.paths)] AS xs, [v.y FOR v IN flatten(shape.paths)] AS ys
    FROM left_layer WHERE NOT $shape_is_void
), right_shapes AS (
    SELECT id, srid, shape.kind, $shape_segments AS segments, reach,
        [v.x FOR v IN flatten(shape.paths)] AS xs, [v.y FOR v IN flatten(shape.paths)] AS ys
    FROM right_layer WHERE NOT $shape_is_void
), candidates AS (
    SELECT l.id AS left_id, r.id AS right_id
    FROM (SELECT id, srid, list_min(xs) AS x0, list_max(xs) AS x1, list_min(ys) AS y0,
            list_max(ys) AS y1 FROM left_shapes) l
    JOIN (SELECT id, srid, list_min(xs) - reach AS x0, list_max(xs) + reach AS x1,
            list_min(ys) - reach AS y0, list_max(ys) + reach AS y1 FROM right_shapes) r
        ON l.srid = r.srid AND l.x0 <= r.x1 AND r.x0 <= l.x1 AND l.y0 <= r.y1 AND r.y0 <= l.y1
), segment_pairs AS (
    SELECT left_id, right_id, l.kind AS left_kind, r.kind AS right_kind, l.n AS left_no,
        r.n AS right_no, l.s.a AS a, l.s.b AS b, r.s.a AS c, r.s.b AS d
    FROM candidates
    JOIN (SELECT id, kind, unnest(segments) AS s, generate_subscripts(segments, 1) AS n
        FROM left_shapes) l ON l.id = left_id
    JOIN (SELECT id, kind, unnest(segments) AS s, generate_subscripts(segments, 1) AS n
        FROM right_shapes) r ON r.id = right_id
), vertex_tests AS (
    -- Each end p of one segment against the other segment, from q to r.
    SELECT left_id, right_id, left_no, right_no, of_left, is_start, other_kind,
        (r.x - q.x) * (p.y - q.y) - (r.y - q.y) * (p.x - q.x) AS turn,
        turn = 0 AND p.x BETWEEN least(q.x, r.x) AND greatest(q.x, r.x)
            AND p.y BETWEEN least(q.y, r.y) AND greatest(q.y, r.y) AS lies_on,
        (q.x <= p.x AND p.x < r.x AND turn < 0) OR (r.x <= p.x AND p.x < q.x AND turn > 0) AS is_below,
        least(1, greatest(0, ((p.x - q.x) * (r.x - q.x) + (p.y - q.y) * (r.y - q.y))
            / nullif((r.x - q.x) ** 2 + (r.y - q.y) ** 2, 0))) AS along,
        sqrt((p.x - q.x - along * (r.x - q.x)) ** 2 + (p.y - q.y - along * (r.y - q.y)) ** 2) AS gap
    FROM (
        SELECT *, unnest([a, b, c, d]) AS p, unnest([c, c, a, a]) AS q, unnest([d, d, b, b]) AS r,
            unnest([true, true, false, false]) AS of_left,
            unnest([true, false, true, false]) AS is_start,
            unnest([right_kind, right_kind, left_kind, left_kind]) AS other_kind
        FROM segment_pairs
    )
), findings AS (
    SELECT left_id, right_id, min(gap) AS gap, false AS is_inside,
        bool_or(lies_on) OR count(DISTINCT (of_left, sign(turn))) FILTER (turn != 0) = 4 AS touches
    FROM vertex_tests GROUP BY left_id, right_id, left_no, right_no
    UNION ALL
    SELECT left_id, right_id, NULL, count(*) % 2 = 1, false
    FROM vertex_tests WHERE is_start AND is_below AND other_kind = 'polygon'
    GROUP BY left_id, right_id, of_left, if(of_left, left_no, right_no)
)
SELECT left_id, right_id, bool_or(touches) AS edges_meet, bool_or(touches OR is_inside) AS meets,
    if(bool_or(touches OR is_inside), 0, min(gap)) AS distance
FROM findings GROUP BY ALL
