-- Each inspection of both networks once.
SELECT 'sani' AS network, inspection_id, line_id, inspection_date, quick_rating FROM sani_inspections
UNION SELECT 'storm', inspection_id, line_id, inspection_date, quick_rating FROM storm_inspections
