SELECT DISTINCT request_id, inspection_id, line_id, quick_rating,
    (epoch_us(inspection_date) - epoch_us(request_date)) // 1000000 AS wait_seconds
FROM work_requests JOIN sani_inspections ON line_id = sani_line_id
    AND inspection_date BETWEEN request_date AND request_date + INTERVAL 720 HOUR
