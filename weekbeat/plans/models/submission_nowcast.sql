WITH known AS (
    SELECT
        project_group_id,
        delivery_date,
        loaded_at,
        total_submission_count AS submissions,
        DATE '2025-03-03' - delivery_date AS days_back
    FROM agent_productivity
    WHERE loaded_at < TIMESTAMP '2025-03-03 06:00'
),
shares AS (
    SELECT
        age,
        sum(submissions) FILTER (loaded_at < delivery_date + age::INT + INTERVAL 6 HOUR)
            / sum(submissions) AS share
    FROM known JOIN range(1, 15) AS ages(age) ON age % 7 = days_back % 7
    WHERE days_back > 28 AND year(delivery_date) >= 2000 AND submissions > 0
    GROUP BY age
),
weeks AS (
    SELECT
        project_group_id,
        days_back <= 7 AS is_current,
        sum(submissions) AS seen,
        sum(submissions / coalesce(share, 1)) AS expected
    FROM known LEFT JOIN shares ON age = days_back
    WHERE days_back BETWEEN 1 AND 14 AND project_group_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    cur.project_group_id,
    cur.seen AS seen_submissions,
    cur.expected AS expected_submissions,
    (cur.seen - prev.seen) / prev.seen AS seen_movt,
    (cur.expected - prev.expected) / prev.expected AS expected_movt
FROM weeks AS cur
LEFT JOIN weeks AS prev ON prev.project_group_id = cur.project_group_id AND NOT prev.is_current
WHERE cur.is_current AND cur.seen IS NOT NULL
