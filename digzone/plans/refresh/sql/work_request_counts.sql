SELECT buffer_id,
    coalesce(p.sani_fo_call_count, 0) AS sani_fo_call_count,
    coalesce(p.storm_fo_call_count, 0) AS storm_fo_call_count
FROM project_buffers LEFT JOIN $stream_work_request_counts p USING (project_id)
