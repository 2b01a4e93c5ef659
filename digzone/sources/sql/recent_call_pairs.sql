-- Each buffer with each row of a recent call that it meets.
SELECT buffer_id, request_id, rtrim(line_of_business, ' ') AS line_of_business
FROM $buffer_features JOIN work_requests ON layer = 'work_requests' AND feature_id = request_id
WHERE request_date > TIMESTAMP '2019-01-15'
