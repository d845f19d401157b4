SELECT
    string_split(sheet_url, '/')[6] AS document_id,
    count(DISTINCT (fetch_id, attempt)) AS attempts,
    count(DISTINCT fetch_id) AS fetches,
    fetches - count(DISTINCT fetch_id) FILTER (status_code = 200) AS failed_fetches,
    max(fetched_at) FILTER (status_code = 200) AS last_success_at
FROM sheet_responses
GROUP BY document_id
