SELECT project_id,
    coalesce(nullif(sanitary, 0), uncategorised) AS sani_fo_call_count,
    coalesce(nullif(storm, 0), uncategorised) AS storm_fo_call_count
FROM (
    SELECT project_id,
        count(*) FILTER (line_of_business = 'Sanitary') AS sanitary,
        count(*) FILTER (line_of_business = 'Storm') AS storm,
        count(*) FILTER (line_of_business IS NULL) AS uncategorised
    FROM project_buffers JOIN $recent_call_pairs USING (buffer_id)
    WHERE project_id IS NOT NULL GROUP BY project_id
)
