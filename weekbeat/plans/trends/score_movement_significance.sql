WITH weekly AS (
    SELECT
        project_group_id,
        week_start,
        count(avg_score) AS n,
        avg(avg_score) AS score,
        if(count(DISTINCT avg_score) = 1, 0, var_samp(avg_score)) AS scatter
    FROM (${dated_facts})
    GROUP BY 1, 2
    HAVING n >= 2
)
SELECT
    project_group_id,
    cur.week_start,
    cur.n AS scored_rows,
    prev.n AS scored_rows_prev,
    cur.score AS avg_quality_score,
    prev.score AS avg_quality_score_prev,
    sqrt(cur.scatter / cur.n + prev.scatter / prev.n) AS standard_error,
    (cur.score - prev.score) / nullif(standard_error, 0) AS t_value
FROM weekly AS cur
JOIN weekly AS prev USING (project_group_id)
WHERE prev.week_start = cur.week_start - 7
