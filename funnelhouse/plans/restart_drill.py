"""Simulate a restart to verify that the worker resumes correctly on a deployment's storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import run_log
from funnelhouse.crm.run_log import WORKER_SOURCE, RunOutcome
from funnelhouse.plans.worker import Worker
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse

_TABLES_BY_COUNT_COLUMN = {
    "raw_deal_count": tables.RAW_DEALS,
    "deal_count": tables.DEALS,
    "deal_product_count": tables.DEAL_PRODUCTS,
}
_STATE_SCHEMA = ", ".join(
    ["watermark timestamp", *(f"{name} bigint" for name in _TABLES_BY_COUNT_COLUMN)]
)
_RUN_STATES = tables.SYNC_LOG.with_columns(_STATE_SCHEMA)
_TABLE_SIZES = Table(
    "drill_sizes", f"last_synced_at timestamp, {_STATE_SCHEMA}", key=("last_synced_at",)
)


def _get_post_run_state(warehouse: Warehouse, outcome: RunOutcome) -> DataFrame:
    """Return a single row with the watermark and table row counts immediately after a run."""
    watermark = run_log.filter_by_source(
        warehouse.read(tables.SYNC_LOG), WORKER_SOURCE
    ).agg(run_log.watermark())
    return warehouse.spark.range(1, numPartitions=1).select(
        F.lit(outcome.run_at).alias("last_synced_at"),
        watermark.scalar().alias("watermark"),
        *(
            warehouse.read(t).groupBy().count().scalar().alias(name)
            for name, t in _TABLES_BY_COUNT_COLUMN.items()
        ),
    )


def sync_run_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Interrupt the worker mid-run, resume it, and restart it again after all runs are loaded.

    The three workers share only the warehouse directory. Returns the log rows they appended, each
    with the watermark and the row counts of three tables immediately after that run.
    """
    pages = InputFolder(spark, data_dir).read(tables.LANDED_PAGES)
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    initial_user_folders = warehouse.current_folders(tables.USERS.name)

    def is_first_step_committed() -> bool:
        return warehouse.current_folders(tables.USERS.name) != initial_user_folders

    reopen = partial(open_warehouse, spark, warehouse.path, seed_dir=data_dir)
    interrupted_worker = Worker(reopen(), should_stop=is_first_step_committed)
    stats_warehouse = open_warehouse(spark, None)
    for worker in (interrupted_worker, Worker(reopen()), Worker(reopen())):
        for outcome in worker.sync_each(pages):
            stats_warehouse.append(
                _TABLE_SIZES, _get_post_run_state(warehouse, outcome)
            )
    sync_log = run_log.filter_by_source(warehouse.read(tables.SYNC_LOG), WORKER_SOURCE)
    return _RUN_STATES.conform(
        sync_log.join(stats_warehouse.read(_TABLE_SIZES), "last_synced_at")
    )
