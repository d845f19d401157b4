"""Stopping a job between two of its writes, as a lost machine would."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter


class Stopped(Exception):
    """The stop that a test has brought about."""


@contextmanager
def stop_after_write(number: int) -> Iterator[None]:
    """Raise ``Stopped`` as soon as that many Parquet writes have succeeded."""
    write, writes = DataFrameWriter.parquet, count(1)

    def write_and_stop(*args, **options) -> None:
        write(*args, **options)
        if next(writes) == number:
            raise Stopped

    with mock.patch.object(DataFrameWriter, "parquet", write_and_stop):
        try:
            yield
        except StreamingQueryException as error:
            if Stopped.__name__ in str(error):
                raise Stopped from error
            raise


def run_with_injected_failures(
    job: Callable[..., DataFrame], *args, **options
) -> DataFrame:
    """Stop a job after its first write, its rerun after the second, and so on until one ends."""
    for writes in count(1):
        with suppress(Stopped), stop_after_write(writes):
            result = job(*args, **options)
            assert writes > 1, "the job was never stopped"
            return result
