-- Projects, workflows and agents ever seen.
SELECT
    count(DISTINCT project_group_id) AS num_projects,
    count(DISTINCT project_id) AS num_workflows,
    count(DISTINCT user_employee_code) AS num_agents
FROM {agent_productivity}
