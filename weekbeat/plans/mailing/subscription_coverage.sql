WITH mentions AS (
    SELECT project_group_id, delivery_date
    FROM agent_productivity
    WHERE delivery_date < DATE '2025-03-03'
    UNION ALL BY NAME
    SELECT project_group_id, recipient_id, is_valid
    FROM report_recipients JOIN (${recipient_address_check}) USING (recipient_id)
)
SELECT
    project_group_id,
    max(delivery_date) AS last_delivery,
    count(recipient_id) AS subscriptions,
    count(*) FILTER (is_valid) AS reachable,
    CASE
        WHEN last_delivery >= DATE '2025-02-24' THEN if(reachable > 0, 'covered', 'unwatched')
        ELSE if(last_delivery IS NULL, 'unknown', 'idle')
    END AS status
FROM mentions
WHERE project_group_id IS NOT NULL
GROUP BY project_group_id
