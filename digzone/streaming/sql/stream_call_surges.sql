SELECT buffer_id, request_date::DATE AS call_day, count(DISTINCT request_id) AS call_count,
    min(request_date) AS first_call, max(request_date) AS last_call
FROM $buffer_features JOIN work_requests ON layer = 'work_requests' AND feature_id = request_id
WHERE request_date IS NOT NULL GROUP BY 1, 2 HAVING call_count >= 3
