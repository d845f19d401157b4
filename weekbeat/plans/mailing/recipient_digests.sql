WITH workflows AS (
    SELECT
        project_group_id,
        project_id,
        sum(total_submission_count) FILTER (delivery_date >= DATE '2025-02-24') AS cur,
        sum(total_submission_count) FILTER (delivery_date < DATE '2025-02-24') AS prev
    FROM agent_productivity
    WHERE delivery_date BETWEEN DATE '2025-02-17' AND DATE '2025-03-02'
    GROUP BY ALL
),
projects AS (
    SELECT
        project_group_id,
        sum(cur) AS num_submissions,
        sum(prev) AS num_submissions_prev,
        first(project_id ORDER BY abs(coalesce(cur, 0) - coalesce(prev, 0)) DESC, project_id)
            FILTER (project_id IS NOT NULL) AS top_workflow_id
    FROM workflows
    GROUP BY project_group_id
)
SELECT
    recipient_id,
    'Hello ' || coalesce(nullif(display_name, ''), 'there') || ',' AS greeting,
    num_submissions,
    num_submissions_prev,
    (num_submissions - num_submissions_prev) / num_submissions_prev AS movt,
    top_workflow_id
FROM report_recipients LEFT JOIN projects USING (project_group_id)
