WITH totals AS (SELECT * FROM (${project_totals}) WHERE total IS NOT NULL),
histories AS (
    SELECT
        cur.*,
        past.total AS past_total,
        median(past.total) OVER (PARTITION BY project_group_id, cur.week_start) AS usual
    FROM totals AS cur
    JOIN totals AS past USING (project_group_id)
    WHERE cur.week_start - past.week_start BETWEEN 7 AND 56
)
SELECT
    project_group_id,
    week_start,
    total AS num_submissions,
    usual,
    median(abs(past_total - usual)) AS spread,
    (total - usual) / nullif(spread, 0) AS deviation,
    abs(total - usual) > 5 * spread AS is_unusual
FROM histories
GROUP BY project_group_id, week_start, total, usual
HAVING count(*) >= 4
