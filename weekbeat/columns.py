"""Column name constants for the fact table, named by business meaning.

The source names are misleading: ``project_group_id`` is the project and ``project_id`` a workflow.
"""

PROJECT_COL = "project_group_id"
PROJECT_NAME_COL = "project_group_name"
WORKFLOW_COL = "project_id"
AGENT_COL = "user_employee_code"
DATE_COL = "delivery_date"
SUBMISSIONS_COL = "total_submission_count"
REJECTIONS_COL = "total_rejection_count"
DURATION_COL = "avg_submission_duration_minutes"
FIRST_GOOD_PCT_COL = "first_good_submission_percentage"
SCORE_COL = "avg_score"
REWORK_DURATION_COL = "avg_rework_submission_duration_minutes"
LOADED_AT_COL = "loaded_at"

WEEK_COL = "week_start"

MEASURE_COLS = (
    SUBMISSIONS_COL,
    REJECTIONS_COL,
    DURATION_COL,
    FIRST_GOOD_PCT_COL,
    SCORE_COL,
    REWORK_DURATION_COL,
)
FACT_KEY_COLS = (WORKFLOW_COL, AGENT_COL, DATE_COL)
DELIVERY_COLS = (PROJECT_COL, PROJECT_NAME_COL, *FACT_KEY_COLS, *MEASURE_COLS)
