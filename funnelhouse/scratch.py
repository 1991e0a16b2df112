"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Spark also knows its actual
size, so it broadcasts the table only if that is safe, and it can split a skewed join against it.
"""

import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.errors import MissingSettingError
from funnelhouse.folders import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise MissingSettingError(
        "set spark.checkpoint.dir to a folder that all executors share"
    )


class Scratch:
    """A temporary directory for intermediate tables.

    When used as a context manager, it is removed on exit. Otherwise it is kept until the
    application ends, so that DataFrames returned to the caller remain readable.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self.path = self._folder.path

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove_now()

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path, partitionBy=list(partition_by))
        return self._spark.read.schema(df.schema).parquet(path)
