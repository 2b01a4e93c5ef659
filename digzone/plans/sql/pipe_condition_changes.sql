WITH graded AS (
    SELECT *, left(quick_rating, 1)::INT AS grade FROM $all_inspections
    WHERE line_id IS NOT NULL AND inspection_date <= TIMESTAMP '2024-01-15'
        AND regexp_matches(quick_rating, '^[0-5]')
)
SELECT network, inspection_id, line_id, lag(inspection_id) OVER history AS previous_inspection_id,
    grade, grade - lag(grade) OVER history AS grade_change,
    (inspection_date::DATE - lag(inspection_date::DATE) OVER history)::INT AS days_between
FROM graded
WINDOW history AS (PARTITION BY network, line_id ORDER BY inspection_date, inspection_id)
QUALIFY previous_inspection_id IS NOT NULL
