WITH events AS (
    SELECT DISTINCT event_id, triggered_at, triggered_at::DATE AS as_of FROM report_requests
),
facts AS (FROM agent_productivity),
projects AS (SELECT project_group_id AS id, min(loaded_at) AS seen FROM facts GROUP BY 1),
workflows AS (SELECT project_id AS id, min(loaded_at) AS seen FROM facts GROUP BY 1),
agents AS (SELECT user_employee_code AS id, min(loaded_at) AS seen FROM facts GROUP BY 1)
SELECT
    event_id,
    'Project Level Summary as at ' || strftime(as_of, '%d %b %Y') AS subject,
    'detailed_output_' || strftime(as_of, '%Y_%m_%d') || '.xlsx' AS attachment_name,
    strftime(as_of - 7, '%d %b %Y') AS start_current_week,
    strftime(as_of - 1, '%d %b %Y') AS end_current_week,
    strftime(as_of - 14, '%d %b %Y') AS start_previous_week,
    strftime(as_of - 8, '%d %b %Y') AS end_previous_week,
    (SELECT count(id) FROM projects WHERE seen <= triggered_at) AS num_projects,
    (SELECT count(id) FROM workflows WHERE seen <= triggered_at) AS num_workflows,
    (SELECT count(id) FROM agents WHERE seen <= triggered_at) AS num_agents
FROM events
