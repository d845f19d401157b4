"""Manage the shared checkpoint directory for intermediate tables and default job outputs."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession

from weekbeat.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_materialized_folders: WeakKeyDictionary[DataFrame, files.TempFolder] = (
    WeakKeyDictionary()
)
_cleanup_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="weekbeat-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    resolved_dir = (
        output_dir or f"{get_checkpoint_dir(spark)}/weekbeat-{uuid.uuid4().hex}"
    )
    log.info("outputs go to %s", resolved_dir)
    return resolved_dir.rstrip("/")


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back.

    The data survives executor loss, and downstream plans get accurate size statistics. A Spark
    checkpoint would propagate the query's estimates and constraints, which accumulate across
    iterations until planning takes longer than execution. The result is bound to
    ``target_session``, which defaults to the session of ``rows``.
    """
    spark = target_session or rows.sparkSession
    folder = files.TempFolder(spark, get_checkpoint_dir(spark))
    if scope := _cleanup_scope.get():
        scope.callback(folder.remove)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results no longer in use; ignore other DataFrames."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as the next iteration's state, then release ``previous_df``."""
    materialized_df = materialize(rows)
    release_materialized(previous_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every table that the current thread materialized within the block."""
    with ExitStack() as scope:
        scope.callback(_cleanup_scope.reset, _cleanup_scope.set(scope))
        yield


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and return the result with a Row of the named aggregates over it."""
    # An Observation would avoid this scan, but leaves the session unable to serialize MLlib models.
    materialized_df = materialize(rows)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
