SELECT network, maintenance_label AS maintenance, material_label AS material, count(*) AS pipe_count,
    count(*) FILTER ($shape_is_void) AS void_count, coalesce(sum(length_ft), 0) AS length_ft
FROM $all_pipes GROUP BY ROLLUP (network, maintenance_label, material_label)
