WITH RECURSIVE flows AS MATERIALIZED (
    SELECT upstream_structure_id AS source, downstream_structure_id AS target,
        coalesce($shape_length, 0) AS feet
    FROM sani_lines WHERE source IS NOT NULL
), plants AS (
    SELECT structure_id FROM sani_structures WHERE rtrim(structure_type, ' ') = 'Treatment Plant'
), distances(structure_id, distance_ft) USING KEY (structure_id) AS (
    SELECT structure_id, 0::DOUBLE FROM plants
    UNION ALL
    SELECT source, min(below.distance_ft + feet)
    FROM distances below JOIN flows ON target = below.structure_id
    LEFT JOIN recurring.distances known ON known.structure_id = source
    WHERE coalesce(below.distance_ft + feet < known.distance_ft, true) GROUP BY source
), hops(structure_id, pipe_hops, plant_id) USING KEY (structure_id) AS (
    SELECT structure_id, 0, structure_id FROM plants
    UNION ALL
    SELECT source, min(below.pipe_hops) + 1, min(below.plant_id)
    FROM hops below JOIN flows ON target = below.structure_id
    LEFT JOIN recurring.hops known ON known.structure_id = source
    WHERE known.structure_id IS NULL GROUP BY source
)
SELECT structure_id, distance_ft, pipe_hops, plant_id
FROM sani_structures LEFT JOIN distances USING (structure_id) LEFT JOIN hops USING (structure_id)
