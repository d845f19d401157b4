WITH movers AS (
    SELECT
        as_of,
        metric,
        first(mover ORDER BY movt DESC, project_group_id, project_group_name) AS data_max,
        first(mover ORDER BY movt, project_group_id, project_group_name) AS data_min
    FROM (
        SELECT *, struct_pack(
            project_group_id, project_group_name, current_week_value, previous_week_value, movt
        ) AS mover
        FROM (${weekly_details})
        WHERE NOT isnan(movt)
    )
    GROUP BY as_of, metric
),
expected AS (
    SELECT DATE '2024-10-28' + 7 * week_no::INT AS as_of, unnest([
        'Number of workflows', 'Number of Agents', 'Number of Submissions',
        'Submission rate per minute', 'Rate of first good submision %', 'Rejection rate %',
        'Average quality score', 'Average rework time'
    ]) AS metric
    FROM range(19) AS weeks(week_no)
)
SELECT as_of, metric, data_max, data_min FROM expected LEFT JOIN movers USING (as_of, metric)
