WITH touched AS (
    SELECT * FROM $project_features JOIN $all_pipes USING (layer, feature_id)
), maintainers AS (
    SELECT project_id, project_type, network, maintenance_label AS primary_maintainer,
        count(*) AS maintainer_pipes
    FROM touched GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY project_id, project_type, network
        ORDER BY maintainer_pipes DESC, primary_maintainer) = 1
), materials AS (
    SELECT project_id, project_type, network, material_label AS primary_material,
        sum(length_ft) AS material_length_ft
    FROM touched GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY project_id, project_type, network
        ORDER BY round(material_length_ft, 6) DESC, primary_material) = 1
)
SELECT * FROM maintainers JOIN materials USING (project_id, project_type, network)
