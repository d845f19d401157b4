"""Tests for loading delivery files. All malformed lines are synthetic."""

from datetime import datetime
from pathlib import Path

from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.stops import run_with_injected_failures
from tests.support.tables import list_parquet_files, make_fact, make_row
from weekbeat.plans.loading.load_reconciliation import load_reconciliation
from weekbeat.plans.loading.load_schema_detection import load_schema_detection
from weekbeat.plans.loading.productivity_file_load import productivity_file_load
from weekbeat.plans.loading.warehouse_load_replay import warehouse_load_replay
from weekbeat.sources.tables import FACTS
from weekbeat.sources.warehouse import APPEND, WRITE_IF_EMPTY, TRUNCATE

VALID_CSV_LINE = '1,"Alpha, ""new""",10,ann,2025-02-24,8,1,2.5,90,,1e0'


def lines(batch_id: int, *texts: str | None) -> list[dict]:
    return [
        make_row("load_lines", batch_id, *line) for line in enumerate(texts, start=1)
    ]


def test_rejected_lines_are_quarantined_with_raw_text_and_reason(
    spark, tables, output_dir
):
    reasons = {
        None: "no_text",
        VALID_CSV_LINE + '"': "malformed_quotes",
        VALID_CSV_LINE + ",": "wrong_field_count",
        VALID_CSV_LINE.replace("02-24", "02-30"): "bad_delivery_date",
        VALID_CSV_LINE.replace(",8,", ",NaN,"): "bad_total_submission_count",
    }
    tables.add("load_lines", lines(1, VALID_CSV_LINE, *reasons))

    productivity_file_load(spark, tables.path, output_dir=output_dir)

    quarantined = spark.read.parquet(f"{output_dir}/loaded_lines/verdict=quarantined")
    assert_rows(quarantined.select("line_text", "reason"), reasons.items())
    accepted = spark.read.parquet(f"{output_dir}/loaded_lines/verdict=accepted")
    assert_rows(
        accepted.select("project_group_name", "avg_score"), [('Alpha, "new"', None)]
    )


def test_incremental_load_adds_only_new_lines(spark, tables, output_dir):
    productivity_file_load(spark, tables.path, output_dir=output_dir)
    assert not Path(output_dir).exists()

    tables.add("load_lines", lines(1, VALID_CSV_LINE, "short"))
    productivity_file_load(spark, tables.path, output_dir=output_dir)
    files_before = list_parquet_files(output_dir)
    productivity_file_load(spark, tables.path, output_dir=output_dir)
    assert list_parquet_files(output_dir) == files_before

    tables.add("load_lines", lines(1, VALID_CSV_LINE, "short", VALID_CSV_LINE))
    result = productivity_file_load(spark, tables.path, output_dir=output_dir)
    assert_rows(
        result.select("line_no", "accepted"), [(1, True), (2, False), (3, True)]
    )


def test_interrupted_load_completes_on_rerun(spark, awkward_dir, output_dir):
    result = run_with_injected_failures(
        productivity_file_load, spark, awkward_dir, output_dir=output_dir
    )

    assert_matches_sql(result, "productivity_file_load", awkward_dir)


def test_last_line_can_widen_inferred_type(spark, tables, output_dir):
    tables.add("load_lines", lines(1, *["1,1,2025-02-24,"] * 2000, "2,0.5,2025-02-25"))

    load_schema_detection(spark, tables.path, output_dir=output_dir)

    assert_rows(
        spark.read.parquet(f"{output_dir}/detected_schemas"),
        [
            (1, 1, "bigint", False, 2001),
            (1, 2, "double", False, 2001),
            (1, 3, "date", False, 2001),
            (1, 4, "string", True, 0),
        ],
    )


def test_load_replay_keeps_only_rows_since_last_truncate(spark, tables, output_dir):
    queue = [
        (None, ["a"], "no_disposition", 0),
        (WRITE_IF_EMPTY, ["b", "c"], "loaded", 2),
        (WRITE_IF_EMPTY, ["d"], "refused", 2),
        (TRUNCATE, ["e"], "loaded", 1),
        (TRUNCATE, [], "empty", 1),
        ("REPLACE", ["f"], "bad_disposition", 1),
        (APPEND, ["g", None], "loaded", 3),
    ]
    for batch_id, (disposition, texts, _, _) in enumerate(queue):
        batch = make_row(
            "load_batches", batch_id, "ops", "daily", disposition, datetime(2025, 3, 1)
        )
        tables.add("load_batches", [batch]).add(
            "load_lines", lines(batch_id, *texts) * 2
        )

    run_with_injected_failures(
        warehouse_load_replay, spark, tables.path, output_dir=output_dir
    )

    target = spark.read.parquet(
        f"{output_dir}/targets/target_dataset=ops/target_table=daily"
    )
    assert_rows(target.select("line_text"), [("e",), ("g",), (None,)])
    load_log = spark.read.parquet(f"{output_dir}/load_log")
    expected = [(batch_id, *entry[2:]) for batch_id, entry in enumerate(queue)]
    assert_rows(load_log.select("batch_id", "outcome", "target_rows"), expected)
    assert_rows(load_log.filter("is_error").select("batch_id"), [(0,), (2,), (5,)])


def test_reconciliation_counts_each_line_once_when_multiple_facts_match(spark, tables):
    replacements = [
        ("", ""),
        (",ann,", ",,"),
        (",8,", ",7,"),
        (",ann,", ",Ann,"),
        (",8,", ",,"),
    ]
    tables.add(
        "load_lines",
        lines(1, *(VALID_CSV_LINE.replace(*pair) for pair in replacements)),
    )
    tables.add(
        FACTS,
        [make_fact(), make_fact(), make_fact(submissions=9), make_fact(agent=None)],
    )

    assert_rows(load_reconciliation(spark, tables.path), [(1, False, 2, 1, 1, 1)])
