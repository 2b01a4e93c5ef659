SELECT DISTINCT request_id,
    CASE WHEN $shape_is_void THEN 'void_shape' WHEN request_date IS NULL THEN 'no_date'
        WHEN request_date > loaded_at THEN 'future_date' ELSE 'ok' END AS status,
    if(status = 'ok', strftime(request_date, '%Y-%m'), NULL) AS request_month,
    if(status = 'ok', 2913, shape.srid) AS srid
FROM work_requests
