WITH calls AS (
    SELECT DISTINCT request_id, address_id, request_date, rtrim(line_of_business, ' ') AS line
    FROM work_requests WHERE address_id IS NOT NULL AND request_date IS NOT NULL
), paused AS (
    SELECT *, request_date > INTERVAL 168 HOUR
        + lag(request_date) OVER (PARTITION BY address_id ORDER BY request_date) AS starts_episode
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (starts_episode) OVER (PARTITION BY address_id ORDER BY request_date)
        AS episode
    FROM paused
)
SELECT address_id, min(request_date) AS first_call, max(request_date) AS last_call,
    count(*) AS call_count, count(*) FILTER (line = 'Sanitary') AS sanitary_calls,
    count(*) FILTER (line = 'Storm') AS storm_calls
FROM numbered GROUP BY address_id, episode HAVING call_count >= 2
