"""Tests for table maintenance jobs, including selective partition rewrites and failure recovery."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, assert_rows, executed_plan
from tests.support.stops import Stopped, run_with_injected_failures, stop_after_write
from tests.support.tables import (
    LAST_WEEK,
    THIS_WEEK,
    change,
    list_parquet_files,
    make_fact,
)
from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    SCORE_COL,
    SUBMISSIONS_COL,
    WORKFLOW_COL,
)
from weekbeat.operators import repeats
from weekbeat.plans.upkeep.agent_code_variants import find_variants
from weekbeat.plans.upkeep.late_arrival_restatement import restate_weeks
from weekbeat.plans.upkeep.productivity_deduplicate import deduplicate_facts
from weekbeat.plans.upkeep.productivity_upsert import productivity_upsert
from weekbeat.plans.upkeep.productivity_validation import RULES, productivity_validation
from weekbeat.plans.upkeep.productivity_version_history import (
    facts_as_of,
    productivity_version_history,
)
from weekbeat.plans.upkeep.project_name_history import build_name_history
from weekbeat.plans.upkeep.weekly_summary_refresh import weekly_summary_refresh
from weekbeat.sources import files
from weekbeat.sources.partitioned import PartitionedTable
from weekbeat.sources.schemas import TABLES, SchemaMismatchError, to_struct_type
from weekbeat.sources.tables import FACTS, read_facts, table_path

QUIET_DAY = date(2025, 1, 6)


@pytest.fixture
def corrected(tables):
    base_rows = [
        make_fact(),
        make_fact(),
        make_fact(agent=None),
        make_fact(day=LAST_WEEK),
        make_fact(day=QUIET_DAY),
    ]
    changes = [
        change(2, submissions=20),
        change(9, changed_at=datetime(2025, 3, 1), submissions=90),
        change(1, submissions=10),
        change(3, "delete", day=LAST_WEEK),
        change(4, "touch", day=QUIET_DAY),
        change(5, "delete", agent=None),
    ]
    return tables.add(FACTS, base_rows).add("productivity_changes", changes)


def test_upsert_replaces_or_deletes_all_rows_with_matching_key(
    spark, corrected, output_dir
):
    run_with_injected_failures(
        productivity_upsert, spark, corrected.path, output_dir=output_dir
    )

    assert_rows(
        read_facts(spark, output_dir).select(AGENT_COL, DATE_COL, SUBMISSIONS_COL),
        [("ann", THIS_WEEK, 20), (None, THIS_WEEK, 8), ("ann", QUIET_DAY, 8)],
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantined_changes")
    assert_rows(
        quarantine_df.select("change_id", "reason"),
        [(4, "unknown_kind"), (5, "null_key")],
    )


def test_upsert_rerun_does_not_rewrite_unchanged_partitions(
    spark, corrected, output_dir
):
    productivity_upsert(spark, corrected.path, output_dir=output_dir)
    unchanged_partition = f"{table_path(output_dir, FACTS)}/{DATE_COL}={QUIET_DAY}"
    files_before = list_parquet_files(unchanged_partition)
    corrected.add("productivity_changes", [change(6, agent="bo", day=LAST_WEEK)])

    merged_df = productivity_upsert(spark, corrected.path, output_dir=output_dir)

    assert_matches_sql(merged_df, "productivity_upsert", corrected.path)
    assert files_before and list_parquet_files(unchanged_partition) == files_before


def test_deduplication_does_not_mix_columns_across_versions(facts_of):
    rows = [
        make_fact(submissions=99, loaded_at=datetime(2025, 2, 25)),
        make_fact(submissions=7, score=None),
        make_fact(submissions=6, score=100),
        make_fact(submissions=None),
        *[make_fact(agent=None)] * 2,
    ]

    deduped_df = deduplicate_facts(facts_of(rows)).select(
        SUBMISSIONS_COL, SCORE_COL, "versions"
    )

    assert_rows(deduped_df, [(7, None, 4), (8, 80, 1), (8, 80, 1)])


def test_validation_splits_input_and_counts_violations_per_rule(
    spark, awkward_dir, output_dir
):
    invalid_df = productivity_validation(spark, awkward_dir, output_dir=output_dir)

    valid_df = spark.read.parquet(f"{output_dir}/clean_deliveries")
    assert_rows(
        valid_df.union(invalid_df.drop("broken_rules")),
        read_facts(spark, awkward_dir).collect(),
    )
    violated_rules = [
        name for row in invalid_df.collect() for name in row.broken_rules.split(",")
    ]
    violations_df = spark.read.parquet(f"{output_dir}/rule_violations")
    assert_rows(violations_df, [(rule, violated_rules.count(rule)) for rule in RULES])


def test_validation_fails_on_missing_and_mistyped_columns(spark, facts_of, output_dir):
    invalid_df = (
        facts_of([make_fact()])
        .drop(SCORE_COL)
        .withColumn(WORKFLOW_COL, F.col(WORKFLOW_COL).cast("string"))
    )
    invalid_df.write.parquet(table_path(output_dir, FACTS))

    with pytest.raises(
        SchemaMismatchError, match=f"{WORKFLOW_COL} .* string; {SCORE_COL} .* missing"
    ):
        productivity_validation(spark, output_dir)


def test_interrupted_refreshes_count_rows_exactly_once(spark, awkward_dir, output_dir):
    summary_df = run_with_injected_failures(
        weekly_summary_refresh, spark, awkward_dir, output_dir=output_dir
    )

    assert_matches_sql(summary_df, "weekly_summary_refresh", awkward_dir)


def test_interrupted_refresh_resumes_with_original_cutoff(spark, tables, output_dir):
    tables.add(
        FACTS, [make_fact(), make_fact(day=LAST_WEEK, loaded_at=datetime(2025, 2, 18))]
    )
    with pytest.raises(Stopped), stop_after_write(1):
        weekly_summary_refresh(spark, tables.path, cutoffs=[], output_dir=output_dir)

    earlier_cutoffs = [datetime(2025, 2, 20)]
    summary_df = weekly_summary_refresh(
        spark, tables.path, cutoffs=earlier_cutoffs, output_dir=output_dir
    )

    assert_rows(summary_df.select("num_rows", "last_refresh"), [(1, 1), (1, 1)])


def test_late_arriving_row_refreshes_only_its_week_partition(spark, tables, output_dir):
    tables.add(FACTS, [make_fact(), make_fact(day=LAST_WEEK)])
    weekly_summary_refresh(spark, tables.path, cutoffs=[], output_dir=output_dir)
    unchanged_partition = f"{output_dir}/weekly_summary/week_start={THIS_WEEK}"
    files_before = list_parquet_files(unchanged_partition)
    tables.add(
        FACTS, [make_fact(day=LAST_WEEK, score=60, loaded_at=datetime(2025, 3, 9))]
    )

    summary_df = weekly_summary_refresh(
        spark, tables.path, cutoffs=[], output_dir=output_dir
    )

    assert_rows(
        summary_df,
        [(1, THIS_WEEK, 1, 1, 8, 80, 1, 1), (1, LAST_WEEK, 2, 1, 16, 70, 1, 2)],
    )
    assert files_before and list_parquet_files(unchanged_partition) == files_before


def test_refresh_ingests_new_files_once_regardless_of_timestamps_and_skips_processed_files(
    spark, tables, output_dir
):
    weekly_summary_refresh(
        spark, tables.add(FACTS, [make_fact()]).path, output_dir=output_dir
    )
    processed_files = list_parquet_files(table_path(tables.path, FACTS))
    for file in processed_files:
        file.write_text("spoiled by the test, so that opening it again would fail")
    tables.add(
        FACTS,
        [make_fact(), make_fact(agent="bo", loaded_at=datetime(2024, 1, 1))],
        files=2,
    )
    for file in list_parquet_files(table_path(tables.path, FACTS)) - processed_files:
        os.utime(file, (1, 1))

    summary_df = run_with_injected_failures(
        weekly_summary_refresh,
        spark,
        tables.path,
        files_per_batch=1,
        output_dir=output_dir,
    )

    assert_rows(summary_df, [(1, THIS_WEEK, 3, 2, 24, 80, 4, 5)])


def test_report_includes_late_prior_week_rows_and_excludes_rows_loaded_at_cutoff(
    facts_of,
):
    rows = [
        make_fact(day=LAST_WEEK, submissions=6, loaded_at=datetime(2025, 2, 18)),
        make_fact(day=LAST_WEEK, submissions=4, loaded_at=datetime(2025, 2, 26)),
        make_fact(submissions=15, loaded_at=datetime(2025, 3, 3, 5, 59)),
        make_fact(submissions=5, loaded_at=datetime(2025, 3, 3, 6)),
    ]

    assert_rows(
        restate_weeks(facts_of(rows)),
        [(1, LAST_WEEK, 1, 6, 10, None, None), (1, THIS_WEEK, 1, 15, 20, 0.5, 1.0)],
    )


def test_name_history_adds_version_for_reused_name_and_ignores_minority_name(facts_of):
    names = {1: "A", 2: "AAB", 5: "B", 9: "BA"}
    dates = {day: date(2025, 1, day) for day in names}
    rows = [
        make_fact(name=name, day=dates[day]) for day in names for name in names[day]
    ]

    assert_rows(
        build_name_history(facts_of(rows)),
        [
            (1, 1, "A", dates[1], dates[5], False),
            (1, 2, "B", dates[5], dates[9], False),
            (1, 3, "A", dates[9], None, True),
        ],
    )


def test_agent_code_variants_map_to_most_frequent_code(facts_of):
    rows = [make_fact(agent=code) for code in ("E1", "E1", "e1", "E1 ", "E2", None)]

    variants_df = find_variants(facts_of(rows)).select(AGENT_COL, "usual_code")

    assert_rows(variants_df, [("e1", "E1"), ("E1 ", "E1")])


def test_reads_are_consistent_during_partially_published_merge(
    spark, corrected, output_dir, monkeypatch
):
    def move_then_fail(*args) -> None:
        monkeypatch.undo()
        files.move(*args)
        raise Stopped

    monkeypatch.setattr(files, "move", move_then_fail)
    with pytest.raises(Stopped):
        productivity_upsert(spark, corrected.path, output_dir=output_dir)

    assert_matches_sql(
        read_facts(spark, output_dir), "productivity_upsert", corrected.path
    )
    path = table_path(output_dir, FACTS)
    staged = {file.name for file in list_parquet_files(f"{path}/_staging")}
    PartitionedTable(spark, path, to_struct_type(TABLES[FACTS]), DATE_COL, True).merge(
        "next", (), None
    )
    assert {
        file.name for file in list_parquet_files(f"{path}/{DATE_COL}={THIS_WEEK}")
    } == staged


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplication_sorts_only_rows_with_duplicate_keys(
    spark, sample_dir, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(repeats, "BROADCAST_BYTES", broadcast_bytes)

    deduped_df = deduplicate_facts(read_facts(spark, sample_dir))

    unique_plan, _, duplicate_plan = executed_plan(deduped_df).partition(
        "SortAggregate"
    )
    assert "HashJoin" in unique_plan and "Sort" not in unique_plan
    assert (
        "Sort" not in duplicate_plan.partition("HashJoin")[2]
        and "ReusedExchange" in unique_plan + duplicate_plan
    )
    assert_matches_sql(deduped_df, "productivity_deduplicate", sample_dir)


@pytest.mark.parametrize("last_columns", ["", f", float({SCORE_COL}) AS {SCORE_COL}"])
def test_validation_checks_each_file_schema_before_writing(
    spark, tables, output_dir, last_columns
):
    table_dir = table_path(tables.add(FACTS, [make_fact()] * 6, files=6).path, FACTS)
    invalid_df = read_facts(spark, tables.path).selectExpr(
        f"struct(* EXCEPT ({SCORE_COL}){last_columns}) odd"
    )
    pq.write_table(
        invalid_df.select("odd.*").toArrow(), f"{table_dir}/the last.parquet"
    )

    with pytest.raises(
        SchemaMismatchError, match=f"the last.parquet, {SCORE_COL} should be double"
    ):
        productivity_validation(spark, tables.path, output_dir=output_dir)

    assert not list_parquet_files(output_dir)


def test_history_tracks_loads_until_first_correction_and_supports_as_of_queries(
    spark, tables, output_dir
):
    timestamps = {day: datetime(2025, 3, day) for day in range(1, 9)}
    loads = [(1, 5), (1, None), (2, 5), (3, 6), (5, 99)]
    tables.add(
        FACTS,
        [
            make_fact(submissions=count, loaded_at=timestamps[day])
            for day, count in loads
        ],
    )
    tables.add(
        FACTS, [make_fact(agent=None), make_fact(agent="bo", loaded_at=timestamps[8])]
    )
    changes = [("delete", 4), ("upsert", 4), ("delete", 6), ("touch", 6), ("upsert", 7)]
    changes = [
        change(change_id, kind, timestamps[day])
        for change_id, (kind, day) in enumerate(changes)
    ]
    tables.add("productivity_changes", changes * 2)

    history_df = productivity_version_history(spark, tables.path, output_dir=output_dir)

    assert_rows(
        history_df.select(
            AGENT_COL, SUBMISSIONS_COL, "version", "valid_from", "valid_to"
        ),
        [
            ("ann", 5, 1, timestamps[1], timestamps[3]),
            ("ann", 6, 2, timestamps[3], timestamps[4]),
            ("ann", 8, 3, timestamps[4], timestamps[6]),
            ("ann", 8, 4, timestamps[7], None),
            ("bo", 8, 1, timestamps[8], None),
        ],
    )
    for day, counts in {3: [(6,)], 6: [], 8: [(8,), (8,)]}.items():
        assert_rows(
            facts_as_of(spark, output_dir, timestamps[day]).select(SUBMISSIONS_COL),
            counts,
        )
