SELECT
    project_group_id,
    as_of,
    num_days AS window_days,
    first(event_id ORDER BY triggered_at, event_id) AS first_event_id,
    min(triggered_at) AS first_triggered_at,
    count(*) AS num_events
FROM (${resolved_requests})
WHERE is_valid
GROUP BY 1, 2, 3
