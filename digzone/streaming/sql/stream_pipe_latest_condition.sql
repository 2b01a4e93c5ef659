WITH inspections AS (
    SELECT * FROM $all_inspections WHERE line_id IS NOT NULL
), latest AS (
    SELECT network, line_id, inspection_id AS last_inspection_id,
        inspection_date AS last_inspection_date, quick_rating AS last_quick_rating
    FROM inspections WHERE inspection_date <= TIMESTAMP '2024-01-15'
    QUALIFY row_number() OVER (
        PARTITION BY network, line_id ORDER BY inspection_date DESC, inspection_id DESC) = 1
)
SELECT * FROM (
    SELECT network, line_id, count(*) AS inspection_count,
        coalesce(max(quick_rating), '0000') AS max_quick_rating
    FROM inspections GROUP BY ALL
) LEFT JOIN latest USING (network, line_id)
