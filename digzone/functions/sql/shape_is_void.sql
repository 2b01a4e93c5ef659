-- Whether the column `shape` is the empty set.
coalesce(
    shape.kind NOT IN ('point', 'line', 'polygon')
    OR len(flatten(shape.paths)) = 0
    OR len([path FOR path IN shape.paths IF path IS NULL]) > 0
    OR len([v FOR v IN flatten(shape.paths) IF (isfinite(v.x) AND isfinite(v.y)) IS NOT TRUE]) > 0,
    true)
