"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

The packing state holds the pending pieces and the gaps (free space) of the open sequences,
range-sorted by descending size. In that order, each gap is pushed onto a stack and each piece pops
one, which is the smallest free gap that fits it. When pieces compete for a gap, the higher-ranked
one gets it and the others get the next gaps on the stack. No task scans the whole state: the stack
depth at a row is a prefix sum, and a piece's gap is the preceding row at the same depth.
"""

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.llm.corpus import whole_text
from weekbeat.llm.tokens import ID_BYTES, LibraryTokenizer
from weekbeat.sources.datasets import create_empty_df
from weekbeat.workspace import release_materialized, materialize, replace_materialized

MAX_SEQUENCE_TOKENS = 4096

_FEW_SLOTS_THRESHOLD = 2
_RUN_KEY_COLS = ("block", "size", "is_gap")

log = logging.getLogger(__name__)


def split_into_pieces(
    documents: DataFrame,
    tokenizer: LibraryTokenizer,
    end_id: int,
    capacity: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    The columns are ``doc_id``, a zero-based ``piece`` index, its ``start`` within the document, its
    ``length`` and its packed ``ids``. A document without text yields one piece holding ``end_id``.
    """
    ids = F.concat(
        tokenizer.ids(whole_text()), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    token_count = f"octet_length(ids) div {ID_BYTES}"
    return (
        documents.select("doc_id", ids.alias("ids"))
        .withColumn(
            "start",
            F.explode_outer(F.expr(f"sequence(0L, {token_count} - 1, {capacity}L)")),
        )
        .selectExpr(
            "doc_id",
            f"int(start div {capacity}) AS piece",
            "start",
            f"least({token_count} - start, {capacity}) AS length",
            f"substring(ids, int(start) * {ID_BYTES} + 1, {capacity * ID_BYTES}) AS ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are filled contiguously from offset 0, longest piece first, with ties broken by input
    order. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    indexed = pieces.select(F.struct("*").alias("row"), F.monotonically_increasing_id())
    indexed = materialize(indexed.toDF("row", "id"))
    state = indexed.selectExpr(
        "nvl(int(row.length), 0) AS size", "false AS is_gap", "id"
    )
    state = materialize(_sort_by_range(state))

    round_matches, sequence_count = [], 0
    while len(lengths := _pending_lengths(runs := _collect_runs(state))):
        if lengths[-1] < 1 or lengths[0] > capacity:
            raise ValueError(f"every length must be from 1 to {capacity}")
        new_ids = range(
            sequence_count, sequence_count + _min_additional_sequences(runs, capacity)
        )
        sequence_count = new_ids.stop
        log.info(
            "packing turn %d works on %d sequences",
            len(round_matches) + 1,
            sequence_count,
        )
        round_matches.append(
            materialize(
                _match_pieces_to_gaps(
                    *_with_empty_sequences(state, runs, new_ids, capacity)
                )
            )
        )
        state = replace_materialized(
            state,
            _next_packing_state(
                state, round_matches[-1], new_ids, capacity, int(lengths[-1])
            ),
        )

    empty_df = create_empty_df(
        pieces.sparkSession, "id bigint, size int, sequence_id bigint"
    )
    assignments = reduce(DataFrame.unionByName, round_matches, empty_df).filter(
        "sequence_id IS NOT NULL"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    assignments = assignments.withColumn(
        "offset", F.sum("size").over(sequence_window) - F.col("size")
    )
    assignments = materialize(assignments)
    release_materialized(state, *round_matches)
    passthrough_names = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_cols = (F.col("row")[name].alias(name) for name in passthrough_names)
    return indexed.join(assignments, "id").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    The collected lists are bounded because a sequence has at most as many pieces as tokens.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _sort_by_range(df: DataFrame) -> DataFrame:
    """Range-sort by descending size, adding the partition id ``block`` and row id ``place``."""
    sort_cols = (F.desc("size"), F.desc("is_gap"), F.col("id"))
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position_cols = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_cols)


def _collect_runs(state: DataFrame) -> dict[str, np.ndarray]:
    """Collect the run-length encoded state: at most two runs per size plus one per partition."""
    runs = state.groupBy(*_RUN_KEY_COLS).agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    table = runs.toArrow().sort_by("first")
    return {name: table[name].to_numpy() for name in table.column_names}


def _pending_lengths(runs: dict[str, np.ndarray]) -> np.ndarray:
    return runs["size"][~runs["is_gap"]]


def _min_additional_sequences(runs: dict[str, np.ndarray], capacity: int) -> int:
    """Return a lower bound on new sequences: for each length, pieces at least that long must fit."""
    gap_counts, piece_counts = (
        np.bincount(runs["size"][mask], runs["rows"][mask], capacity + 1).astype(
            np.int64
        )
        for mask in (runs["is_gap"], ~runs["is_gap"])
    )
    # Defer shorter pieces: opening sequences for them early would leave long pieces poorly paired.
    if (slots := capacity // _pending_lengths(runs)[0]) <= _FEW_SLOTS_THRESHOLD:
        piece_counts[: capacity // (slots + 1) + 1] = 0
    sizes, lower_bound = np.arange(capacity + 1), 0
    for length in np.flatnonzero(piece_counts):
        excess = piece_counts[length:] - gap_counts[length:]
        for unit in (1, length):
            lower_bound = max(
                lower_bound,
                -(-(excess @ (sizes[length:] // unit)) // (capacity // unit)),
            )
    return int(lower_bound)


def _empty_sequences(state: DataFrame, new_ids: range, capacity: int) -> DataFrame:
    ids = state.sparkSession.range(new_ids.start, new_ids.stop)
    return ids.selectExpr(
        f"{capacity} AS size", "true AS is_gap", "id", "-1 AS block", "id place"
    )


def _with_empty_sequences(
    state: DataFrame, runs: dict[str, np.ndarray], new_ids: range, capacity: int
) -> tuple[DataFrame, dict[str, np.ndarray]]:
    """Add empty sequences at the start of the sort order, since they have the largest gaps."""
    run = {
        "block": -1,
        "size": capacity,
        "is_gap": True,
        "first": new_ids.start,
        "rows": len(new_ids),
    }
    runs = {name: np.insert(values, 0, run[name]) for name, values in runs.items()}
    return state.unionByName(_empty_sequences(state, new_ids, capacity)), runs


def _match_pieces_to_gaps(state: DataFrame, runs: dict[str, np.ndarray]) -> DataFrame:
    """Return each pending piece with the ``sequence_id`` of its matched gap, or null if none."""
    # Push a gap once for each time the longest piece fits into it, which saves many rounds.
    slots = np.maximum(runs["size"] // _pending_lengths(runs)[0], 1)
    step = np.where(runs["is_gap"], slots, -1)
    depth_after = np.cumsum(step * runs["rows"])
    depth_before = depth_after - step * runs["rows"]
    min_level = depth_after[~runs["is_gap"]].min() + 1

    run_depths = state.sparkSession.createDataFrame(
        pa.table({**runs, "step": step, "before": depth_before})
    )
    stack_ops = state.join(F.broadcast(run_depths), list(_RUN_KEY_COLS))
    stack_ops = stack_ops.withColumn("depth", F.expr("before + step * (place - first)"))
    levels = f"if(is_gap, sequence(greatest(depth + 1, {min_level}), depth + step), array(depth))"
    stack_ops = stack_ops.filter(f"NOT is_gap OR depth + step >= {min_level}")
    stack_ops = stack_ops.select(
        "id", "size", "is_gap", F.explode(F.expr(levels)).alias("level")
    )

    # Pushes and pops alternate within a level, with at most one of each per size.
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), F.desc("is_gap"))
    matched = stack_ops.withColumn("sequence_id", F.lag("id").over(level_window))
    return matched.filter("NOT is_gap").select("id", "size", "sequence_id")


def _next_packing_state(
    state: DataFrame, matched: DataFrame, new_ids: range, capacity: int, min_length: int
) -> DataFrame:
    """Return the unmatched pieces and the remaining gaps of at least ``min_length``."""
    gaps = state.unionByName(_empty_sequences(state, new_ids, capacity)).filter(
        "is_gap"
    )
    size_deltas = matched.filter("sequence_id IS NOT NULL").selectExpr(
        "sequence_id", "-size"
    )
    remaining_gaps = (
        gaps.select("id", "size")
        .union(size_deltas)
        .groupBy("id")
        .agg(F.expr("int(sum(size)) size"))
    )
    remaining_gaps = remaining_gaps.filter(F.col("size") >= min_length).selectExpr(
        "size", "true AS is_gap", "id"
    )
    pending_pieces = matched.filter("sequence_id IS NULL").selectExpr(
        "size", "false AS is_gap", "id"
    )
    return _sort_by_range(remaining_gaps.union(pending_pieces))
