WITH shares AS (
    SELECT
        project_group_id,
        week_start,
        sum(total_submission_count)
            / sum(sum(total_submission_count)) OVER (PARTITION BY project_group_id, week_start)
            AS share
    FROM (${staffed_facts})
    WHERE total_submission_count > 0
    GROUP BY project_group_id, week_start, user_employee_code
)
SELECT
    project_group_id,
    week_start,
    count(*) AS num_agents,
    1 / sum(share * share) AS effective_agents,
    max(share) AS top_agent_share
FROM shares
GROUP BY ALL
