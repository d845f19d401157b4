WITH answers AS (
    SELECT fetch_id, sheet_url, value_ranges[1].cell_rows AS grid
    FROM sheet_responses
    WHERE status_code = 200 AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY attempt) = 1
),
data_rows AS (SELECT *, unnest(generate_series(2, len(grid)))::INT AS row_no FROM answers),
cells AS (SELECT *, unnest(generate_series(1, len(grid[1])))::INT AS column_no FROM data_rows)
SELECT
    fetch_id,
    row_no,
    column_no,
    string_split(sheet_url, '/')[6] AS document_id,
    grid[1][column_no] AS column_name,
    grid[row_no][column_no] AS cell_text
FROM cells
