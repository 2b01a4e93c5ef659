SELECT a.buffer_id, b.buffer_id AS other_buffer_id, a.project_id, b.project_id AS other_project_id,
    abs(a.anticipated_construction_start::DATE - b.anticipated_construction_start::DATE)::INT
        AS days_apart
FROM $touching_buffers
JOIN project_buffers a ON a.buffer_id = left_id JOIN project_buffers b ON b.buffer_id = right_id
WHERE left_id < right_id AND days_apart <= 365 AND NOT coalesce(
    a.project_id = b.project_id AND rtrim(a.project_type, ' ') = rtrim(b.project_type, ' '), false)
