SELECT
    (SELECT count(project_group_id) FROM (SELECT DISTINCT project_group_id FROM agent_productivity))
        AS num_projects,
    (SELECT count(project_id) FROM (SELECT DISTINCT project_id FROM agent_productivity))
        AS num_workflows,
    (SELECT count(agent) FROM (SELECT DISTINCT user_employee_code AS agent FROM agent_productivity))
        AS num_agents
