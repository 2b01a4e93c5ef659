SELECT buffer_id,
    root || 'SaniLineDetail' || tail AS sani_line_detail_report,
    root || 'SaniStructureDetail' || tail AS sani_structure_detail_report,
    root || 'StormLineDetail' || tail AS storm_line_detail_report,
    root || 'StormStructureDetail' || tail AS storm_structure_detail_report
FROM (
    SELECT buffer_id, 'https://reports.example/?/' AS root,
        '&SharePointId=' || project_id || '&ProjectType=' || replace(project_type, ' ', '%20') AS tail
    FROM project_buffers
)
