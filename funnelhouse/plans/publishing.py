"""Publish warehouse tables as named views, compact them, and reclaim unused storage."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.plans.worker import Worker
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse


def compact_tables(warehouse: Warehouse, target_tables: Iterable[Table]) -> None:
    """Compact tables that appends have fragmented across folders, and refresh their views."""

    def compact(table: Table) -> None:
        warehouse.compact(table)
        warehouse.point_view_at(table.name, warehouse.read(table))

    existing_tables = filter(warehouse.is_written, target_tables)
    run_concurrently(
        warehouse.spark, *(partial(compact, table) for table in existing_tables)
    )


def publish_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all landed runs, delete the table versions they supersede, and query each table's view.

    Returns each table's row count and, for raw tables, the latest `synced_at`. Versions written by
    earlier processes are not deleted; `Warehouse.superseded_folders` lists them.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    Worker(warehouse).sync(InputFolder(spark, data_dir).read(tables.LANDED_PAGES))
    compact_tables(warehouse, tables.CORE_TABLES)
    warehouse.free_superseded()

    def summarize_table(table: Table) -> DataFrame:
        latest_sync_expr = (
            "max(synced_at)" if table in tables.RAW_TABLES else "timestamp(NULL)"
        )
        return spark.table(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{latest_sync_expr} AS newest_synced_at",
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables.CORE_TABLES))
