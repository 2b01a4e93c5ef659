WITH conduits AS (
    SELECT conduit_id, flatten(shape.paths)[1] AS a, flatten(shape.paths)[-1] AS b
    FROM priority_lines WHERE NOT $shape_is_void
), pipes AS (
    SELECT line_id, flatten(shape.paths)[1] AS c, flatten(shape.paths)[-1] AS d
    FROM sani_lines WHERE shape.srid = 2913 AND NOT $shape_is_void
), candidates AS (
    SELECT conduit_id, line_id, sqrt(least(
        greatest((a.x - c.x) ** 2 + (a.y - c.y) ** 2, (b.x - d.x) ** 2 + (b.y - d.y) ** 2),
        greatest((a.x - d.x) ** 2 + (a.y - d.y) ** 2, (b.x - c.x) ** 2 + (b.y - c.y) ** 2)
    )) AS offset_ft
    FROM conduits JOIN pipes ON c.x + d.x BETWEEN a.x + b.x - 21 AND a.x + b.x + 21
    WHERE round(offset_ft, 6) <= 10
)
SELECT conduit_id, count(line_id) OVER (PARTITION BY conduit_id) AS candidate_count, line_id, offset_ft
FROM priority_lines LEFT JOIN candidates USING (conduit_id)
QUALIFY row_number() OVER (PARTITION BY conduit_id ORDER BY round(offset_ft, 6), line_id) = 1
