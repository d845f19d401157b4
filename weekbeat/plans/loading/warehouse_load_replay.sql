-- Applies the batches of each target strictly one after another.
WITH RECURSIVE queue AS (
    SELECT
        *,
        (SELECT count(DISTINCT line_no) FROM load_lines AS l WHERE l.batch_id = b.batch_id) AS size,
        row_number() OVER (
            PARTITION BY target_dataset, target_table ORDER BY submitted_at, batch_id
        ) AS turn
    FROM load_batches AS b
),
applied AS (
    SELECT DISTINCT
        target_dataset, target_table, 0::BIGINT AS turn, NULL::BIGINT AS batch_id,
        NULL::VARCHAR AS outcome, 0::BIGINT AS rows_written, 0::BIGINT AS target_rows
    FROM queue
    UNION ALL
    SELECT
        q.target_dataset,
        q.target_table,
        q.turn,
        q.batch_id,
        CASE
            WHEN coalesce(write_disposition, '') = '' THEN 'no_disposition'
            WHEN size = 0 THEN 'empty'
            WHEN write_disposition NOT IN ('WRITE_APPEND', 'WRITE_TRUNCATE', 'WRITE_EMPTY')
                THEN 'bad_disposition'
            WHEN write_disposition = 'WRITE_EMPTY' AND a.target_rows > 0 THEN 'refused'
            ELSE 'loaded'
        END AS verdict,
        if(verdict = 'loaded', size, 0) AS written,
        written + if(verdict = 'loaded' AND write_disposition = 'WRITE_TRUNCATE', 0, a.target_rows)
    FROM applied AS a
    JOIN queue AS q
        ON q.target_dataset = a.target_dataset
        AND q.target_table = a.target_table
        AND q.turn = a.turn + 1
)
SELECT
    batch_id, target_dataset || '.' || target_table AS table_id, outcome, rows_written, target_rows
FROM applied
WHERE turn > 0
