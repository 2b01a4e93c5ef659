WITH latest AS (
    SELECT network, line_id, quick_rating[1]::INT AS grade FROM $all_inspections
    WHERE quick_rating[1] IN ('0', '1', '2', '3', '4', '5') AND inspection_date <= '2024-01-15'
    QUALIFY row_number() OVER (
        PARTITION BY network, line_id ORDER BY inspection_date DESC, inspection_id DESC) = 1
), nodes AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY network, line_id) AS id, network, line_id, grade, length_ft, shape
    FROM $all_pipes JOIN latest USING (network, line_id)
    ANTI JOIN $buffer_features USING (layer, feature_id)
    WHERE grade >= 4 AND shape.srid = 2913 AND length_ft IS NOT NULL
), left_layer AS (SELECT id, shape.srid, shape FROM nodes),
right_layer AS (SELECT *, 51 AS reach FROM left_layer),
links AS MATERIALIZED (SELECT left_id, right_id FROM $shape_pairs WHERE round(distance, 6) <= 50),
members AS (
    SELECT *, count(*) OVER proposal AS proposal_pipes, sum(length_ft) OVER proposal AS proposal_ft
    FROM nodes JOIN $least_connected USING (id) WINDOW proposal AS (PARTITION BY label)
)
SELECT network, line_id, grade,
    dense_rank() OVER (ORDER BY round(proposal_ft, 6) DESC, label) AS proposal_rank,
    proposal_pipes, proposal_ft
FROM members
