SELECT project_id, line_of_business, count(request_id) AS request_count
FROM project_buffers LEFT JOIN $recent_call_pairs USING (buffer_id) GROUP BY ALL
