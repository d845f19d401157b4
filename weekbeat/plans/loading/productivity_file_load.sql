WITH lines AS (${line_fields}),
fitting AS (
    SELECT
        batch_id,
        line_no,
        integers[1] AS project_group_id,
        fields[2] AS project_group_name,
        integers[3] AS project_id,
        fields[4] AS user_employee_code,
        dates[5] AS delivery_date,
        doubles[6] AS total_submission_count,
        doubles[7] AS total_rejection_count,
        doubles[8] AS avg_submission_duration_minutes,
        doubles[9] AS first_good_submission_percentage,
        doubles[10] AS avg_score,
        doubles[11] AS avg_rework_submission_duration_minutes
    FROM lines
    WHERE len(fields) = 11
        AND (fields[1] IS NULL) = (integers[1] IS NULL)
        AND (fields[3] IS NULL) = (integers[3] IS NULL)
        AND (fields[5] IS NULL) = (dates[5] IS NULL)
        AND list_count(fields[6:11]) = list_count(doubles[6:11])
)
SELECT
    batch_id,
    line_no,
    fitting.batch_id IS NOT NULL AS accepted,
    fitting.* EXCLUDE (batch_id, line_no)
FROM lines LEFT JOIN fitting USING (batch_id, line_no)
