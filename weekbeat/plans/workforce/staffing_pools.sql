WITH RECURSIVE members AS (
    SELECT project_group_id, user_employee_code
    FROM (${staffed_facts})
    GROUP BY 1, 2
    HAVING count(DISTINCT delivery_date) >= 3
),
links AS (
    SELECT DISTINCT a.project_group_id AS here, b.project_group_id AS there
    FROM members AS a JOIN members AS b USING (user_employee_code)
),
reachable AS (
    SELECT project_group_id, project_group_id AS here
    FROM agent_productivity
    WHERE project_group_id IS NOT NULL
    UNION
    SELECT project_group_id, there FROM reachable JOIN links USING (here)
),
projects AS (SELECT project_group_id, min(here) AS pool_id FROM reachable GROUP BY 1),
pools AS (
    SELECT
        pool_id,
        count(DISTINCT project_group_id) AS pool_projects,
        count(DISTINCT user_employee_code) AS pool_agents
    FROM projects LEFT JOIN members USING (project_group_id)
    GROUP BY pool_id
)
SELECT project_group_id, pool_id, pool_projects, pool_agents
FROM projects JOIN pools USING (pool_id)
