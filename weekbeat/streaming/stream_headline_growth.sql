WITH arrivals AS (
    SELECT
        *,
        min(load_date) OVER (PARTITION BY project_group_id) AS project_since,
        min(load_date) OVER (PARTITION BY project_id) AS workflow_since,
        min(load_date) OVER (PARTITION BY user_employee_code) AS agent_since
    FROM (SELECT *, loaded_at::DATE AS load_date FROM agent_productivity)
),
daily AS (
    SELECT
        load_date,
        count(DISTINCT project_group_id) FILTER (project_since = load_date) AS new_projects,
        count(DISTINCT project_id) FILTER (workflow_since = load_date) AS new_workflows,
        count(DISTINCT user_employee_code) FILTER (agent_since = load_date) AS new_agents
    FROM arrivals
    GROUP BY load_date
)
SELECT
    *,
    (sum(new_projects) OVER to_date)::BIGINT AS num_projects,
    (sum(new_workflows) OVER to_date)::BIGINT AS num_workflows,
    (sum(new_agents) OVER to_date)::BIGINT AS num_agents
FROM daily
WINDOW to_date AS (ORDER BY load_date)
