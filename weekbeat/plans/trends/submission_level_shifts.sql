WITH totals AS (${project_totals}),
spans AS (
    SELECT project_group_id, min(week_start) AS first_week, max(week_start) - first_week AS num_days
    FROM totals
    GROUP BY project_group_id
),
calendar AS (
    SELECT project_group_id, first_week + unnest(generate_series(0, num_days, 7))::INT AS week_start
    FROM spans
),
series AS (
    SELECT project_group_id, week_start, coalesce(total, 0) AS total
    FROM calendar LEFT JOIN totals USING (project_group_id, week_start)
),
sides AS (
    SELECT project_group_id, cut.week_start AS shift_week, total, s.week_start < shift_week AS early
    FROM calendar AS cut JOIN series AS s USING (project_group_id)
),
cuts AS (
    SELECT
        project_group_id,
        shift_week,
        avg(total) FILTER (early) AS mean_before,
        avg(total) FILTER (NOT early) AS mean_after,
        1 - (
            var_pop(total) FILTER (early) * count(*) FILTER (early)
                + var_pop(total) FILTER (NOT early) * count(*) FILTER (NOT early)
        ) / nullif(var_pop(total) * count(*), 0) AS explained_share
    FROM sides
    GROUP BY 1, 2
    HAVING count(*) >= 8 AND count(*) FILTER (early) >= 3 AND count(*) FILTER (NOT early) >= 3
)
SELECT *
FROM cuts
QUALIFY row_number() OVER (
    PARTITION BY project_group_id ORDER BY round(explained_share, 12) DESC, shift_week
) = 1
