WITH dated AS (
    SELECT *, date_trunc('week', delivery_date)::DATE AS week_start
    FROM agent_productivity
    WHERE project_group_id IS NOT NULL AND delivery_date IS NOT NULL
),
reports AS (
    SELECT DISTINCT project_group_id, week_start, week_start + INTERVAL '7 days 6 hours' AS made_at
    FROM dated
),
seen AS (
    SELECT
        r.project_group_id,
        r.week_start,
        d.week_start = r.week_start AS is_current,
        d.loaded_at < r.made_at AS in_time,
        total_submission_count AS submissions
    FROM reports AS r
    JOIN dated AS d
        ON d.project_group_id = r.project_group_id AND r.week_start - d.week_start IN (0, 7)
)
SELECT
    project_group_id,
    week_start,
    count(*) FILTER (is_current AND NOT in_time) AS late_rows,
    sum(submissions) FILTER (is_current AND in_time) AS reported_submissions,
    sum(submissions) FILTER (is_current) AS final_submissions,
    (reported_submissions - sum(submissions) FILTER (NOT is_current AND in_time))
        / sum(submissions) FILTER (NOT is_current AND in_time) AS reported_movt,
    (final_submissions - sum(submissions) FILTER (NOT is_current))
        / sum(submissions) FILTER (NOT is_current) AS final_movt
FROM seen
GROUP BY project_group_id, week_start
