-- The dated fact rows that name both a project and an agent.
SELECT * FROM (${dated_facts}) WHERE project_group_id IS NOT NULL AND user_employee_code IS NOT NULL
