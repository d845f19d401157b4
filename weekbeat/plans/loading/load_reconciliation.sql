WITH claims AS (
    SELECT
        batch_id,
        line_no,
        integers[3] AS workflow,
        fields[4] AS agent,
        dates[5] AS delivered,
        doubles[6] AS submissions,
        coalesce(
            len(fields) = 11 AND workflow IS NOT NULL AND delivered IS NOT NULL
                AND submissions IS NOT NULL AND NOT contains(lower(fields[6]), 'e'),
            false
        ) AS usable
    FROM (${line_fields})
),
verdicts AS (
    SELECT batch_id, CASE
        WHEN NOT usable THEN 'unusable'
        WHEN bool_or(total_submission_count = submissions) THEN 'matched'
        WHEN count(project_id) > 0 THEN 'different'
        ELSE 'absent'
    END AS verdict
    FROM claims
    LEFT JOIN agent_productivity
        ON project_id = workflow
        AND user_employee_code IS NOT DISTINCT FROM agent
        AND delivery_date = delivered
    GROUP BY batch_id, line_no, usable
)
SELECT
    batch_id,
    count(submitted_at) > 0 AS is_registered,
    count(*) FILTER (verdict = 'matched') AS matched_lines,
    count(*) FILTER (verdict = 'different') AS different_lines,
    count(*) FILTER (verdict = 'absent') AS absent_lines,
    count(*) FILTER (verdict = 'unusable') AS unusable_lines
FROM verdicts FULL JOIN load_batches USING (batch_id)
GROUP BY ALL
