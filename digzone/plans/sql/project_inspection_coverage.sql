SELECT project_id, project_type, network, count(*) AS pipe_count,
    count(*) FILTER (is_current IS NULL) AS never_inspected,
    count(*) FILTER (NOT is_current) AS overdue,
    coalesce(sum(length_ft) FILTER (is_current IS NOT TRUE), 0) AS backlog_ft,
    coalesce(sum(length_ft) FILTER (is_current), 0) AS current_ft
FROM (SELECT *, last_inspection_date >= TIMESTAMP '2019-01-15' AS is_current FROM $line_detail_report)
GROUP BY ALL
