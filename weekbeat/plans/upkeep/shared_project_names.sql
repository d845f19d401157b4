SELECT
    trim(regexp_replace(
        translate(project_group_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n]+', ' ', 'g'
    ), ' ') AS name_key,
    count(DISTINCT project_group_id) AS num_projects,
    count(DISTINCT project_group_name) AS spellings,
    array_to_string(list_sort(list(DISTINCT project_group_id)), ', ') AS project_ids
FROM agent_productivity
WHERE project_group_id IS NOT NULL AND project_group_name IS NOT NULL
GROUP BY name_key
HAVING num_projects > 1
