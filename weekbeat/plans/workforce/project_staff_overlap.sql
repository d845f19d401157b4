WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY project_group_id) AS team
    FROM (SELECT DISTINCT project_group_id, user_employee_code FROM agent_productivity)
    WHERE user_employee_code IS NOT NULL
)
SELECT
    a.project_group_id AS project_a,
    b.project_group_id AS project_b,
    a.team AS team_a,
    b.team AS team_b,
    count(*) AS shared_agents,
    shared_agents / (team_a + team_b - shared_agents) AS overlap
FROM members AS a
JOIN members AS b USING (user_employee_code)
WHERE a.project_group_id < b.project_group_id
GROUP BY 1, 2, 3, 4
HAVING shared_agents >= 2
