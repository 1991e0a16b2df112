"""Helpers for running Arrow batch functions and materializing intermediate tables."""

import sys
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from funnelhouse.scratch import Scratch
from funnelhouse.session import with_settings

Batches = Iterator[pa.RecordBatch]

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, setting the session's batch size to 4 MB if it is unset."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, "4m")
    return df.mapInArrow(func, schema)


def write_table(df: DataFrame, path: str, compression: str = "zstd") -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back.

    Upstream shuffle files are cleaned up because the written table survives executor loss.
    """
    spark = df.sparkSession
    # Rows can be several MB, and by default Parquet buffers 100 rows before checking the page size.
    writer = df.write.option("parquet.page.size.row.check.min", "1")
    with with_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize `df` in the cluster's shared scratch directory.

    The table lives as long as `scratch`, or until the application ends if none is given.
    """
    return write_table(
        df, f"{(scratch or Scratch(df.sparkSession)).path}/{uuid4().hex}"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
