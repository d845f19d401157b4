"""Parquet tables with partition-level updates.

Hidden directories support crash recovery: ``_staging`` holds a merge's new partitions until they
are published, and ``_steps`` holds a marker file for each completed merge.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekbeat.sources import files
from weekbeat.sources.datasets import create_empty_df
from weekbeat.workspace import cached

Step = int | str
Transform = Callable[[DataFrame], DataFrame]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Compact a partition once it has MAX_EXTRA_FILES more files than one per TARGET_FILE_BYTES.
MAX_EXTRA_FILES = 8
TARGET_FILE_BYTES = 4 * 2**20

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedMerge:
    """A merge staged at ``path`` to replace ``partitions``; ``filled`` lists those with rows."""

    step: Step
    path: str
    partition_by: str
    partitions: list[str]
    filled: list[str]


def find_pending_merge(spark: SparkSession, path: str) -> StagedMerge | None:
    """Return the fully staged but uncommitted merge for the table at ``path``, if any."""
    for name in files.list_names(spark, f"{path}/_staging"):
        manifest_path = f"{path}/_staging/{name}/merge.json"
        if files.exists(spark, manifest_path):
            merge = StagedMerge(**files.read_json_file(spark, manifest_path))
            if not files.exists(spark, _step_marker_path(path, merge.step, "done")):
                return merge
    return None


def _step_marker_path(path: str, step: Step, marker: str) -> str:
    return f"{path}/_steps/{step}.{marker}"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table stored as a standard partitioned Parquet directory any reader can open.

    Partitions are dates or a fixed number of buckets, so partition lists are always small. Each
    partition is identified by its value as a string, as in its directory name.

    With ``keeps_replaced``, a merge is written once and renamed into place, and the replaced
    partitions are retained under ``_replaced/<step>`` until the owner removes them. Otherwise,
    Spark overwrites the partitions with a copy of the staged data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    keeps_replaced: bool = False

    def partitions(self) -> set[str]:
        """Return the table's existing partition values."""
        return self._partitions_in(self.path)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )
        return {
            row[0]
            for row in df.select(self.partition_by).distinct().select(value).collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read some or all partitions, as if any pending merge had been committed."""
        merge = find_pending_merge(self.spark, self.path)
        staged, stale = self._outstanding(merge) if merge else (set(), set())
        current = self.partitions() - stale
        requested = current | staged if partitions is None else set(partitions)
        df = self._read(self.path, current & requested)
        return (
            df.unionByName(self._read(merge.path, staged & requested)) if merge else df
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``.

        Any of ``partitions`` with no rows in ``df`` are truncated. To keep retries safe, ``df``
        must not be derived from this table; use ``merge`` if it is.
        """
        stale = self.partitions().intersection(partitions)
        if stale:
            stale -= self.partitions_of(df)
        self._overwrite(self._writer(df), stale)

    def create(self, df: DataFrame, step: Step = "create") -> None:
        """Populate a new table or retry an interrupted initial load. Otherwise a no-op."""
        if self._is_new(step):
            self._note(step, "creates")
            self.replace(df)
            self._note(step, "done", self.partitions())

    def merge(
        self, step: Step, partitions: Collection[str], combine: Transform
    ) -> set[str]:
        """Replace ``partitions`` with ``combine(existing rows)``, exactly once per ``step``.

        Replacing multiple partitions is not atomic, so the new data is fully staged before any
        existing file is modified, and the next call completes an interrupted merge. Returns the
        partitions replaced by this step, whether in this call or an earlier one.
        """
        if pending_merge := find_pending_merge(self.spark, self.path):
            log.warning(
                "completing the interrupted merge %s of %s",
                pending_merge.step,
                self.path,
            )
            self._publish(pending_merge)
        if self._noted(step, "done"):
            return set(
                files.read_json_file(
                    self.spark, _step_marker_path(self.path, step, "done")
                )["replaced"]
            )
        if partitions and self._is_new(step):
            self.create(combine(create_empty_df(self.spark, self.schema)), step)
        elif partitions:
            log.info(
                "merging step %s into %d partitions of %s",
                step,
                len(partitions),
                self.path,
            )
            with files.staging_folder(
                self.spark, f"{self.path}/_staging"
            ) as staging_dir:
                path = f"{staging_dir}/rows"
                self._writer(combine(self.read(partitions))).parquet(path)
                staged = sorted(self._partitions_in(path))
                merge = StagedMerge(
                    step, path, self.partition_by, sorted(partitions), staged
                )
                files.write_json_file(
                    self.spark, f"{staging_dir}/merge.json", asdict(merge)
                )
                self._publish(merge)
        return set(partitions)

    def absorb(self, step: Step, df: DataFrame, combine: Transform) -> set[str]:
        """Merge aggregates into their partitions, applying ``combine`` to existing and new rows."""
        if self._is_new(step):
            self.create(df, step)
            return self.partitions()
        with cached(df):
            affected = self.partitions_of(df)
            return self.merge(
                step, affected, lambda existing: combine(existing.unionByName(df))
            )

    def compact(self, step: Step, partitions: Collection[str]) -> None:
        """Compact any of ``partitions`` that have accumulated too many small files from appends."""
        to_compact = set()
        for partition in self.partitions().intersection(partitions):
            num_files, num_bytes = files.measure(
                self.spark, self._folder(self.path, partition)
            )
            if num_files >= MAX_EXTRA_FILES + num_bytes // TARGET_FILE_BYTES:
                to_compact.add(partition)
        self.merge(step, to_compact, lambda existing: existing)

    def _is_new(self, step: Step) -> bool:
        """Return whether the table is empty except for data from an incomplete ``step``."""
        if self._noted(step, "creates"):
            return not self._noted(step, "done")
        return not self.partitions() and not find_pending_merge(self.spark, self.path)

    def _outstanding(self, merge: StagedMerge) -> tuple[set[str], set[str]]:
        """Return the partitions still staged and the existing ones left to replace or truncate."""
        staged = self._partitions_in(merge.path)
        to_truncate = set(merge.partitions).difference(merge.filled)
        return staged, self.partitions() & (staged | to_truncate)

    def _publish(self, merge: StagedMerge) -> None:
        staged, stale = self._outstanding(merge)
        if self.keeps_replaced:
            self._move(stale, self.path, f"{self.path}/_replaced/{merge.step}")
            self._move(staged, merge.path, self.path)
        else:
            writer = self._read(merge.path, staged).write.partitionBy(self.partition_by)
            self._overwrite(writer, stale - staged)
        self._note(merge.step, "done", merge.partitions)

    def _move(self, partitions: set[str], source: str, target: str) -> None:
        for partition in sorted(partitions):
            files.move(
                self.spark,
                self._folder(source, partition),
                self._folder(target, partition),
            )

    def _overwrite(self, writer: DataFrameWriter, to_truncate: set[str]) -> None:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
        for partition in to_truncate:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_by)
            empty_df.write.mode("overwrite").parquet(self._folder(self.path, partition))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced = df.select(*self.schema.names).hint("rebalance", self.partition_by)
        return rebalanced.write.partitionBy(self.partition_by)

    def _partitions_in(self, root: str) -> set[str]:
        return {name.partition("=")[2] for name in files.list_names(self.spark, root)}

    def _read(self, root: str, partitions: set[str]) -> DataFrame:
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        partition_dirs = (
            self._folder(root, partition) for partition in sorted(partitions)
        )
        return reader.parquet(*partition_dirs).select(*self.schema.names)

    def _folder(self, root: str, partition: str) -> str:
        return f"{root}/{self.partition_by}={partition}"

    def _note(self, step: Step, marker: str, replaced: Collection[str] = ()) -> None:
        if not self._noted(step, marker):
            path = _step_marker_path(self.path, step, marker)
            files.write_json_file(self.spark, path, {"replaced": sorted(replaced)})

    def _noted(self, step: Step, marker: str) -> bool:
        return files.exists(self.spark, _step_marker_path(self.path, step, marker))
