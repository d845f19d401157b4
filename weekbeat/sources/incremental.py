"""A summary table that is updated incrementally, without a full rebuild."""

import logging

from pyspark.sql import DataFrame

from weekbeat.sources.datasets import create_empty_df
from weekbeat.sources.partitioned import PartitionedTable, Transform

log = logging.getLogger(__name__)


class IncrementalSummary:
    """A summary table at ``path``, maintained from partial aggregates in ``<path>_partials``.

    ``aggregate`` reduces rows with the schema of ``source`` to partial aggregates, ``merge``
    combines partials by key, and ``finalize`` turns the partials of whole partitions into result
    rows. Each batch is merged into the partials exactly once, so they do not grow with the number
    of batches and replaying a batch after an interruption does not double-count.
    """

    def __init__(
        self,
        source: DataFrame,
        path: str,
        partition_by: str,
        aggregate: Transform,
        merge: Transform,
        finalize: Transform,
    ) -> None:
        spark = source.sparkSession
        empty_partials = aggregate(create_empty_df(spark, source.schema))
        self.partials = PartitionedTable(
            spark, f"{path}_partials", empty_partials.schema, partition_by
        )
        self.table = PartitionedTable(
            spark, path, finalize(empty_partials).schema, partition_by
        )
        self._summarize = aggregate
        self._combine = merge
        self._finish = finalize

    def record(self, batch_df: DataFrame, batch_id: int) -> set[str]:
        """Merge a batch into the partial aggregates and return the affected partitions."""
        affected_partitions = self.partials.absorb(
            batch_id, self._summarize(batch_df), self._combine
        )
        log.info(
            "step %d concerns %d partitions of %s",
            batch_id,
            len(affected_partitions),
            self.table.path,
        )
        return affected_partitions

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch and overwrite only the affected partitions of the summary table."""
        if affected_partitions := self.record(batch_df, batch_id):
            self.table.replace(self._finish(self.partials.read(affected_partitions)))
