SELECT network, project_id, rtrim(maintenance, ' ') AS maintenance, rtrim(material, ' ') AS material,
    count(line_id) AS pipe_count, coalesce(sum(length_ft), 0) AS length_ft
FROM (SELECT buffer_id, project_id, unnest(['sani', 'storm']) AS network FROM project_buffers)
LEFT JOIN ($buffer_features JOIN $all_pipes USING (layer, feature_id)) USING (buffer_id, network)
GROUP BY 1, 2, 3, 4
