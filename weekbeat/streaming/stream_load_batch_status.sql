WITH lines AS (
    SELECT batch_id, list_sort(list(DISTINCT line_no)) AS numbers FROM load_lines GROUP BY batch_id
)
SELECT
    batch_id,
    target_dataset || '.' || target_table AS table_id,
    CASE
        WHEN table_id IS NULL THEN 'unregistered'
        WHEN numbers IS NULL THEN 'no_lines'
        WHEN numbers = generate_series(1, len(numbers)) THEN 'complete'
        ELSE 'gaps'
    END AS status,
    coalesce(len(numbers), 0) AS num_lines,
    numbers[-1] AS last_line_no
FROM lines FULL JOIN load_batches USING (batch_id)
