WITH sheets AS (
    SELECT *, value_ranges[1].cell_rows AS grid, [
        translate(trim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR cell IN value_ranges[1].cell_rows[1]
    ] AS headings
    FROM sheet_responses
    WHERE status_code = 200
),
entries AS (
    SELECT
        fetched_at,
        fetch_id,
        attempt,
        row_no,
        trim(grid[row_no][list_position(headings, 'project_group_id')], ' ') AS id_text,
        trim(grid[row_no][list_position(headings, 'week_start')], ' ') AS week_text,
        replace(trim(grid[row_no][list_position(headings, 'target_submissions')], ' '), ',', '')
            AS target_text
    FROM (SELECT *, unnest(generate_series(2, len(grid))) AS row_no FROM sheets)
),
targets AS (
    SELECT
        try_cast(id_text AS BIGINT) AS project_group_id,
        try_cast(week_text AS DATE) AS week_start,
        try_cast(target_text AS BIGINT) AS target_submissions
    FROM entries
    WHERE regexp_full_match(id_text, '[0-9]{1,18}')
        AND regexp_full_match(week_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(target_text, '[0-9]{1,15}')
        AND isodow(week_start) = 1
        AND target_submissions > 0
    QUALIFY row_number() OVER (
        PARTITION BY project_group_id, week_start
        ORDER BY fetched_at DESC, fetch_id DESC, attempt DESC, row_no DESC
    ) = 1
)
SELECT
    t.project_group_id,
    week_start,
    target_submissions,
    coalesce(sum(total_submission_count), 0) AS num_submissions,
    num_submissions / target_submissions AS attainment
FROM targets AS t
LEFT JOIN agent_productivity AS f
    ON f.project_group_id = t.project_group_id
    AND delivery_date BETWEEN week_start AND week_start + 6
GROUP BY 1, 2, 3
