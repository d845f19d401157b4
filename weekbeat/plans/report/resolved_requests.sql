-- Each request once, with its defaults filled in.
SELECT DISTINCT
    event_id,
    triggered_at,
    project_group_id,
    CASE
        WHEN as_of_text IS NULL THEN triggered_at::DATE
        WHEN regexp_full_match(as_of_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND as_of_text >= '0001'
            THEN try_cast(as_of_text AS DATE)
    END AS as_of,
    coalesce(window_days, 7) AS num_days,
    as_of IS NOT NULL AND num_days BETWEEN 1 AND 366 AS is_valid
FROM report_requests
