WITH daily AS (
    SELECT project_group_id, delivery_date, project_group_name
    FROM agent_productivity
    WHERE project_group_id IS NOT NULL
        AND project_group_name IS NOT NULL
        AND delivery_date IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY project_group_id, delivery_date ORDER BY count(*) DESC, project_group_name
    ) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY project_group_id ORDER BY delivery_date)
            - row_number() OVER (
                PARTITION BY project_group_id, project_group_name ORDER BY delivery_date
            ) AS run
    FROM daily
),
starts AS (
    SELECT project_group_id, project_group_name, run, min(delivery_date) AS valid_from
    FROM runs
    GROUP BY ALL
)
SELECT
    project_group_id,
    (row_number() OVER by_start)::INT AS version,
    project_group_name,
    valid_from,
    lead(valid_from) OVER by_start AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW by_start AS (PARTITION BY project_group_id ORDER BY valid_from)
