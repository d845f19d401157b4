WITH agents AS (
    SELECT
        project_group_id,
        week_start + days_later AS week_start,
        user_employee_code AS agent,
        bool_or(days_later = 0) AS in_later,
        bool_or(days_later = 7) AS in_earlier,
        sum(total_submission_count * if(days_later = 0, 1, -1)) AS change
    FROM (SELECT *, unnest([0, 7]) AS days_later FROM (${complete_week_facts}))
    WHERE project_group_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    project_group_id,
    week_start,
    count(agent) FILTER (NOT in_earlier) AS joiners,
    count(agent) FILTER (NOT in_later) AS leavers,
    count(agent) FILTER (in_earlier AND in_later) AS stayers,
    coalesce(sum(change) FILTER (agent IS NOT NULL AND NOT in_earlier), 0) AS from_joiners,
    coalesce(sum(change) FILTER (agent IS NOT NULL AND NOT in_later), 0) AS from_leavers,
    coalesce(sum(change) FILTER (agent IS NOT NULL AND in_earlier AND in_later), 0) AS from_stayers,
    coalesce(sum(change) FILTER (agent IS NULL), 0) AS from_unattributed,
    coalesce(sum(change), 0) AS total_change
FROM agents
GROUP BY 1, 2
HAVING bool_or(in_later) AND bool_or(in_earlier)
