WITH cells AS (
    SELECT
        *,
        if(regexp_matches(column_name, '^(total|avg|first)_'), try_cast(cell AS DOUBLE), NULL)
            AS measure
    FROM (
        SELECT
            date_trunc('week', loaded_at)::DATE AS week_start,
            COLUMNS(* EXCLUDE (loaded_at))::TEXT
        FROM agent_productivity
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (week_start))))
),
profiles AS (
    SELECT
        week_start,
        column_name,
        count(*) AS num_rows,
        avg((cell IS NULL)::INT) AS null_share,
        min(measure) AS lowest,
        avg(measure) AS mean,
        max(measure) AS highest
    FROM cells
    GROUP BY ALL
)
SELECT
    cur.* EXCLUDE (lowest, mean, highest),
    cur.null_share - prev.null_share AS null_share_change,
    cur.lowest,
    cur.mean,
    cur.highest
FROM profiles AS cur
LEFT JOIN profiles AS prev
    ON prev.column_name = cur.column_name AND prev.week_start = cur.week_start - 7
