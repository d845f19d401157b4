from unittest import mock

import pytest
from pyspark.sql import functions as F

from weekbeat.sources import files
from weekbeat.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_dir,
    replace_materialized,
)


def test_materializes_to_configured_checkpoint_dir(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )

    assert metrics.total == 10
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"

    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session)


def test_deletes_only_replaced_or_out_of_scope_intermediate_tables(spark, output_dir):
    def files_exist() -> list[bool]:
        return [
            files.exists(spark, df.inputFiles()[0])
            for df in (source_df, first_df, second_df, scoped_df)
        ]

    spark.range(3).write.parquet(output_dir)
    source_df = spark.read.parquet(output_dir)
    first_df = replace_materialized(source_df, source_df)
    second_df = replace_materialized(first_df, first_df)
    with scratch_scope():
        scoped_df = materialize(second_df)
        assert files_exist() == [True, False, True, True]

    assert files_exist() == [True, False, True, False]
