"""Root cause analysis for the report's top movers.

A slice filters on one or more of workflow, agent and weekday. Its explained share is the fraction
of the movement that would disappear if the slice were reverted to its previous-week values. The
search is greedy: each iteration selects the best slice that overlaps none of the earlier ones, with
those already reverted. A very broad slice trivially explains any movement, so the score also
rewards a high explained share relative to the slice's share of rows.

In the output, a null dimension matches any value and '(none)' matches rows where it is null. The
search covers at most sixteen movers, which bounds the size of every broadcast in this module.
"""

from datetime import date
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekbeat.columns import (
    AGENT_COL,
    DATE_COL,
    PROJECT_NAME_COL,
    PROJECT_COL,
    WORKFLOW_COL,
)
from weekbeat.functions.dates import weekday_name
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.metrics import MEASURE_TOTALS, METRICS, evaluate, measure_totals
from weekbeat.operators.movers import (
    CURRENT,
    PREVIOUS,
    flatten_movers,
    build_report_movers,
)
from weekbeat.operators.ranking import first_row
from weekbeat.operators.summary import summarize_reports
from weekbeat.operators.weeks import report_rows
from weekbeat.periods import REPORT_DATE
from weekbeat.sources.tables import read_facts
from weekbeat.workspace import release_materialized, materialize

MAX_SLICES = 3
MIN_EXPLAINED_SHARE = 0.05

_GROUP_KEYS = [PROJECT_COL, PROJECT_NAME_COL]
_MOVER_KEYS = ["metric", "extremum", *_GROUP_KEYS, "movt"]
_DIMENSIONS = {"workflow": WORKFLOW_COL, "agent": AGENT_COL, "weekday": "day_name"}
# Distinct-count metrics. A mover uses at most one of them, tracked in its ``members`` column.
_DISTINCT_COUNT_COLUMNS = {"workflows": WORKFLOW_COL, "agents": AGENT_COL}
_TOTALS = ("members", *MEASURE_TOTALS)


def explain_movers(
    facts: DataFrame, report_date: date, max_slices: int = MAX_SLICES
) -> DataFrame:
    """Return up to ``max_slices`` disjoint slices per top mover, each with its explained share."""
    summary = summarize_reports(facts, report_date, report_date)
    top_movers = flatten_movers(build_report_movers(summary, [report_date]), ["metric"])
    movers = materialize(top_movers.filter("movt != 0"))
    mover_facts = report_rows(facts, report_date).join(
        F.broadcast(movers), _GROUP_KEYS, "left_semi"
    )
    cells = materialize(_aggregate_cells(mover_facts))
    slices = materialize(_slice_changes(cells))

    state = _init_search_state(movers, slices.filter("depth = 0"))
    causes = []
    for _ in range(max_slices):
        causes.append(
            materialize(_select_best_slices(state, slices.filter("depth > 0"), cells))
        )
        reverted_totals = {name: F.expr(f"{name} - {name}_change") for name in _TOTALS}
        state = causes[-1].withColumns(reverted_totals).select(*state.columns)
    release_materialized(movers, cells, slices)
    return reduce(DataFrame.unionByName, causes).select(
        *_MOVER_KEYS,
        F.size("chosen").alias("place"),
        "slice.*",
        "row_share",
        "explained_share",
        "cumulative_share",
    )


def _aggregate_cells(facts: DataFrame) -> DataFrame:
    """Aggregate each project week into cells, one per workflow, agent and weekday."""
    with_weekday = facts.withColumn("day_name", weekday_name(DATE_COL))
    grouped = with_weekday.groupBy(*_GROUP_KEYS, "is_current", *_DIMENSIONS.values())
    return grouped.agg(F.count("*").alias("rows"), *measure_totals())


def _label_sql(column: str) -> str:
    return f"nvl(string({column}), '(none)')"


def _aggregate_by_slice(
    cells: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate cells by every subset of the dimensions; ``depth`` 0 is the total per key."""
    slice_fields = (
        F.expr(f"if(grouping({column}) = 0, {_label_sql(column)}, NULL) AS {dimension}")
        for dimension, column in _DIMENSIONS.items()
    )
    columns = list(_DIMENSIONS.values())
    subsets = (
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    )
    grouped = cells.groupingSets(
        [[*keys, *subset] for subset in subsets], *keys, *columns
    )
    depth = len(_DIMENSIONS) - F.bit_count(F.grouping_id())
    return grouped.agg(
        F.struct(*slice_fields).alias("slice"), depth.alias("depth"), *aggregates
    )


def _slice_changes(cells: DataFrame) -> DataFrame:
    """Compute each slice's previous-week totals and week-over-week changes."""
    weights = {"prev": "if(is_current, 0, 1)", "change": "if(is_current, 1, -1)"}
    totals = (
        F.expr(f"zeroifnull(sum({name} * {weight})) AS {name}_{suffix}")
        for name in MEASURE_TOTALS
        for suffix, weight in weights.items()
    )
    return _aggregate_by_slice(cells, _GROUP_KEYS, F.sum("rows").alias("rows"), *totals)


def _distinct_count_changes(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute the drop in a mover's distinct count from reverting a slice after those ``chosen``.

    Distinct counts are not additive across slices: a workflow or agent is counted as long as it has
    at least one cell.
    """
    member = F.coalesce(
        *(
            F.when(
                F.col("metric") == metric.label,
                F.col(_DISTINCT_COUNT_COLUMNS[metric.formula]).cast("string"),
            )
            for metric in METRICS
            if metric.formula in _DISTINCT_COUNT_COLUMNS
        )
    )
    in_slice_sql = " AND ".join(
        f"(earlier.{name} = {_label_sql(column)}) IS NOT FALSE"
        for name, column in _DIMENSIONS.items()
    )
    movers = F.broadcast(state.select(*_MOVER_KEYS, "chosen"))
    member_cells = (
        cells.join(movers, _GROUP_KEYS)
        .withColumn("member", member)
        .dropna(subset="member")
    )
    keys = ["metric", "extremum", "member"]
    active_cell_count = F.expr(
        f"count_if(is_current != exists(chosen, earlier -> {in_slice_sql})) AS standing"
    )
    cell_deltas = _aggregate_by_slice(
        member_cells, keys, F.expr("sum(if(is_current, 1, -1)) AS lost")
    ).filter("lost != 0")
    return (
        join_lookup(
            cell_deltas, member_cells.groupBy(*keys).agg(active_cell_count), keys
        )
        .groupBy("metric", "extremum", "slice")
        .agg(F.expr("sum(int(standing > 0) - int(standing > lost)) AS members_change"))
    )


def _init_search_state(movers: DataFrame, project_totals: DataFrame) -> DataFrame:
    """Initialize each mover's current totals, previous-week ``baseline`` and ``gap`` to explain."""
    baseline = _metric_value("{0}_prev")
    actual = _metric_value("({0}_prev + {0}_change)")
    member_counts = {
        "members_prev": F.col(PREVIOUS),
        "members_change": F.col(CURRENT) - F.col(PREVIOUS),
    }
    return project_totals.join(
        F.broadcast(movers.withColumns(member_counts)), _GROUP_KEYS
    ).select(
        *_MOVER_KEYS,
        *(F.expr(f"{name}_prev + {name}_change AS {name}") for name in _TOTALS),
        baseline.alias("baseline"),
        F.abs(actual - baseline).alias("gap"),
        F.col("rows").alias("project_rows"),
        F.lit(0.0).alias("cumulative_share"),
        F.array_repeat("slice", 0).alias("chosen"),
    )


def _select_best_slices(
    state: DataFrame, slices: DataFrame, cells: DataFrame
) -> DataFrame:
    """Select each mover's highest-scoring slice that is disjoint from those already ``chosen``."""
    disjoint_sql = " OR ".join(
        f"earlier.{name} != slice.{name}" for name in _DIMENSIONS
    )
    remaining_gap = F.abs(_metric_value("({0} - {0}_change)") - F.col("baseline"))
    cumulative_share = F.round(1 - F.try_divide(remaining_gap, "gap"), 9)
    candidates = (
        slices.join(F.broadcast(state), _GROUP_KEYS)
        .filter(f"forall(chosen, earlier -> ({disjoint_sql}) IS TRUE)")
        .join(
            _distinct_count_changes(state, cells),
            ["metric", "extremum", "slice"],
            "left",
        )
        .fillna(0, "members_change")
        .withColumns(
            {
                "row_share": F.col("rows") / F.col("project_rows"),
                "explained_share": cumulative_share - F.col("cumulative_share"),
                "cumulative_share": cumulative_share,
                "chosen": F.array_append("chosen", F.col("slice")),
            }
        )
    )
    explained_share = F.col("explained_share")
    meets_threshold = explained_share >= MIN_EXPLAINED_SHARE
    score = F.when(
        meets_threshold, explained_share * F.log1p(explained_share / F.col("row_share"))
    )
    best_slices = first_row(
        candidates, ["metric", "extremum"], [score.desc(), "depth", "slice"]
    )
    return best_slices.filter(meets_threshold)


def _metric_value(sql_template: str) -> Column:
    """Evaluate each row's ``metric``, resolving its input totals through ``sql_template``."""

    def resolve_total(name: str) -> Column:
        return F.expr(
            sql_template.format("members" if name in _DISTINCT_COUNT_COLUMNS else name)
        )

    values = {
        metric.label: evaluate(metric.formula, resolve_total, F.try_divide)
        for metric in METRICS
    }
    return F.coalesce(
        *(F.when(F.col("metric") == label, value) for label, value in values.items())
    )


def movement_root_cause_search(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find the workflow, agent and weekday slices that explain each of a report's top movers."""
    return explain_movers(read_facts(spark, data_dir), report_date)
