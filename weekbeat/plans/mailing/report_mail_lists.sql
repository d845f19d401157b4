WITH addresses AS (
    SELECT project_group_id, lower(header_field) AS field, address, min(recipient_id) AS first_id
    FROM report_recipients
    WHERE lower(header_field) IN ('to', 'cc') AND address <> ''
    GROUP BY ALL
)
SELECT
    project_group_id,
    coalesce(string_agg(address, ', ' ORDER BY first_id) FILTER (field = 'to'), '') AS to_line,
    coalesce(string_agg(address, ', ' ORDER BY first_id) FILTER (field = 'cc'), '') AS cc_line,
    count(*) FILTER (field = 'to') AS to_count,
    count(*) FILTER (field = 'cc') AS cc_count
FROM addresses
GROUP BY project_group_id
