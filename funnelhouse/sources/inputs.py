"""Read input tables from Parquet or JSON Lines files, always with their declared schema."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.folders import HadoopPath
from funnelhouse.scratch import Scratch
from funnelhouse.session import configure, apply_defaults
from funnelhouse.sources import tables
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse

FORMAT_BY_SUFFIX = {".parquet": "parquet", ".jsonl": "json", ".json": "json"}

# Fail on malformed records. The default mode would turn them into all-null rows.
_READ_OPTIONS = {"mode": "FAILFAST"}

_FILE_NAMES = {
    tables.DEALS.name: "stored_deals",
    tables.DEAL_PRODUCTS.name: "stored_deal_products",
    tables.RAW_STAGES.name: "raw_stages",
}
RAW_LOOKUPS = Table(
    "raw_lookups",
    "id string, resource string, payload string, synced_at timestamp, updated_at timestamp",
    key=("id", "resource"),
)
_LOOKUP_RESOURCES = {
    tables.RAW_FUNNELS.name: "pipelines",
    tables.RAW_SOURCES.name: "sources",
    tables.RAW_CAMPAIGNS.name: "campaigns",
}


def _infer_format(path: str) -> str:
    return FORMAT_BY_SUFFIX.get(os.path.splitext(path.rstrip("/"))[1], "parquet")


def _require_existing_location(spark: SparkSession, path: str) -> HadoopPath:
    location = HadoopPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{path} does not exist")
    return location


def _session_for(spark: SparkSession, table: Table) -> SparkSession:
    if table == tables.LANDED_PAGES:
        # A page can exceed 100 KB, so the default batch of 4096 rows could take 400 MB per task.
        apply_defaults(spark, {"spark.sql.parquet.columnarReaderBatchSize": "512"})
    return configure(spark)


def read_files(
    spark: SparkSession, path: str, table: Table, file_format: str | None = None
) -> DataFrame:
    """Read a file or directory, inferring `file_format` from the path's extension if omitted."""
    _require_existing_location(spark, path)
    return _session_for(spark, table).read.load(
        path, file_format or _infer_format(path), table.schema, **_READ_OPTIONS
    )


def stream_files(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file or directory as a stream, oldest files first."""
    file_format = file_format or _infer_format(path)
    options = _READ_OPTIONS | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    if _require_existing_location(spark, path).is_file():
        # The file stream source requires a directory or glob, so match the single file with a glob.
        parent_dir, name = os.path.split(path)
        path = os.path.join(parent_dir, f"{{{name}}}")
    # A stream started on an empty directory cannot discover partitions and matches columns by
    # position. Spark returns partition columns last, so the schema must declare them last.
    columns = sorted(table.columns, key=lambda name: name in table.partition_by)
    schema = ", ".join(f"{name} {table.types[name]}" for name in columns)
    stream = _session_for(spark, table).readStream.load(
        path, file_format, schema, **options
    )
    return stream.select(table.columns)


class InputFolder:
    """A read-only folder with one file or subfolder per table, such as `raw_deals.parquet`.

    Beside the landed pages and the deal export it holds a dump of an existing warehouse. There
    the fact and the product bridge are called `stored_deals` and `stored_deal_products`, the raw
    stages `raw_stages`, and the raw funnels, sources and campaigns share the file `raw_lookups`.
    The folder may also be a warehouse itself, whose tables then take precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = os.fspath(path).rstrip("/")
        self._as_warehouse = Warehouse(spark, self.path)

    def read(self, table: Table) -> DataFrame:
        if self._as_warehouse.is_written(table):
            return self._as_warehouse.read(table)
        if table.name in _LOOKUP_RESOURCES:
            resource_filter = F.col("resource") == _LOOKUP_RESOURCES[table.name]
            return self.read(RAW_LOOKUPS).where(resource_filter).select(table.columns)
        return read_files(self.spark, self._find(table), table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame for a missing table, as in a new warehouse."""
        _require_existing_location(self.spark, self.path)
        try:
            return self.read(table)
        except FileNotFoundError:
            return table.empty(self.spark)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        return stream_files(
            self.spark, self._find(table), table, files_per_batch=files_per_batch
        )

    def _find(self, table: Table) -> str:
        name = _FILE_NAMES.get(table.name, table.name)
        input_dir = HadoopPath(self.spark, self.path)
        for suffix in FORMAT_BY_SUFFIX:
            if input_dir.holds(name + suffix):
                return f"{self.path}/{name}{suffix}"
        raise FileNotFoundError(
            f"{self.path} has no Parquet or JSON-lines table named {name}"
        )


def open_warehouse(
    spark: SparkSession, warehouse_dir: str | None, seed_dir: str | None = None
) -> Warehouse:
    """Open a job's target warehouse, optionally seeded from the tables in `seed_dir`.

    Without `warehouse_dir`, tables go to a scratch directory that lasts until the application ends.
    """
    seed = InputFolder(spark, seed_dir) if seed_dir else None
    return Warehouse(
        spark, Scratch(spark).path if warehouse_dir is None else warehouse_dir, seed
    )
