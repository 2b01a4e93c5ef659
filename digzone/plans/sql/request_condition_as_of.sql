SELECT request_id, sani_line_id, inspection_id, inspection_date, quick_rating
FROM work_requests
LEFT JOIN sani_inspections ON line_id = sani_line_id AND inspection_date <= request_date
WHERE sani_line_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY inspection_date DESC, inspection_id DESC) = 1
