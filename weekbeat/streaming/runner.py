"""Run a streaming query until all available files are processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from weekbeat.session import changed_settings
from weekbeat.workspace import materialize, scratch_scope

# Store keyed state in RocksDB on the executors' disks, with changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream: DataFrame,
    table_path: str,
    handle_batch: Callable[[DataFrame, int], None],
    *,
    has_state: bool = False,
) -> None:
    """Pass each pending micro-batch to ``handle_batch``, which updates the table.

    The checkpoint is stored next to the table. After an interruption, the last batch is replayed
    with the same rows and batch ID, so the handler must be idempotent. Any tables it materializes
    are released when it returns.

    A stateful stream (``has_state``) runs in update mode. Spark disables adaptive query execution
    for such streams, so each batch is materialized and passed on in the caller's session.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle_batch(materialize(batch, spark) if has_state else batch, batch_id)

    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in STATE_STORE_CONF.items()
    }
    with changed_settings(spark, settings):
        query = (
            stream.writeStream.outputMode("update" if has_state else "append")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{table_path}_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
