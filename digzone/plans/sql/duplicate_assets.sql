WITH assets AS (
    SELECT layer, feature_id, shape.kind, srid, shape.paths FROM $all_features
    WHERE regexp_matches(layer, '^s.*_(lines|structures)') AND NOT $shape_is_void
), both_ways AS (
    SELECT * FROM assets
    UNION SELECT * REPLACE (list_reverse([list_reverse(path) FOR path IN paths]) AS paths) FROM assets
)
SELECT layer, a.feature_id, min(b.feature_id) AS original_id, count(*) AS drawings
FROM assets a JOIN both_ways b USING (layer, kind, srid, paths)
GROUP BY ALL HAVING original_id < a.feature_id
