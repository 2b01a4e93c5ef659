-- The list of the segments of the column `shape`, each from vertex a to vertex b.
flatten([
    [
        {'a': path[i], 'b': path[if(shape.kind = 'point', i, i % len(path) + 1)]}
        FOR i IN generate_series(1, len(path) - if(shape.kind = 'line' AND len(path) > 1, 1, 0))
    ]
    FOR path IN shape.paths
])
