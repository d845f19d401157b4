"""Helpers for running Arrow UDFs on size-bounded chunks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**18
# Larger chunks amortise work that runs once per distinct word or n-gram in a chunk.
LARGE_CHUNK_BYTES = 2**21
CHUNK_ROWS = 2048
BATCH_BYTES = 7 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is buffered several times off-heap, and by default it can hold 64 MB of text.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, most_bytes: int
) -> Iterator[Rows]:
    """Yield consecutive slices within the row and byte limits; oversized rows are yielded alone."""
    if len(rows) > CHUNK_ROWS or len(rows) > 1 and rows.nbytes > most_bytes:
        yield from iter_chunks(rows[: len(rows) // 2], most_bytes)
        yield from iter_chunks(rows[len(rows) // 2 :], most_bytes)
    elif len(rows):
        yield rows


def apply_in_chunks(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    most_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` per chunk; it takes one array per column and returns one value per row."""
    limit_arrow_batch_size()

    @F.arrow_udf(return_type)
    def chunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, most_bytes):
                yield func(*chunk.flatten())

    return chunked(
        F.struct(*(column.alias(f"_{n}") for n, column in enumerate(columns)))
    )
