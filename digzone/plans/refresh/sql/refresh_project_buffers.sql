SELECT buffer_id, project_id, project_type, project_name, anticipated_design_start,
    anticipated_construction_start, sani_max_quick_rating, storm_max_quick_rating,
    sani_no_inspection_count, storm_no_inspection_count, sani_observed_iandi_count,
    sani_structural_defect_count, sani_line_count, sani_structure_count, storm_line_count,
    storm_structure_count, cip_project_count, sani_fo_call_count, storm_fo_call_count,
    pcswmm_hi_priority_line_count, pcswmm_lo_priority_line_count, sani_primary_maintainer,
    sani_primary_material, storm_primary_maintainer, storm_primary_material, has_pump_station,
    has_force_main, sani_line_detail_report, sani_structure_detail_report,
    storm_line_detail_report, storm_structure_detail_report
FROM (SELECT buffer_id, project_id, project_type FROM project_buffers)
JOIN $sync_project_information USING (buffer_id)
JOIN $sani_inspection_summary USING (buffer_id)
JOIN $storm_inspection_summary USING (buffer_id)
JOIN $sani_line_count USING (buffer_id)
JOIN $sani_structure_count USING (buffer_id)
JOIN $storm_line_count USING (buffer_id)
JOIN $storm_structure_count USING (buffer_id)
JOIN $capital_project_count USING (buffer_id)
JOIN $work_request_counts USING (buffer_id)
JOIN $priority_line_counts USING (buffer_id)
JOIN $sani_primary_attributes USING (buffer_id)
JOIN $storm_primary_attributes USING (buffer_id)
JOIN $pump_station_force_main_flags USING (buffer_id)
JOIN $detail_report_urls USING (buffer_id)
