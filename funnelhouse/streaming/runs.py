"""Run the worker on a stream of landed pages, and track watermarks from the run log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import run_log
from funnelhouse.crm.bridges import deals_with_pair_counts
from funnelhouse.crm.run_log import RunOutcome
from funnelhouse.functions.measures import seconds_between
from funnelhouse.plans import steps
from funnelhouse.plans.worker import Worker
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.seals import nullify_bodies
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.follow import AVAILABLE_NOW, TriggerConfig, run_stream
from funnelhouse.streaming.landing import LandingZone

RUN_WATERMARKS = Table(
    "run_watermarks",
    "source string, last_run_at timestamp, watermark timestamp, is_failing boolean, "
    "lag_seconds bigint",
    key=("source",),
)


def run_page_stream(
    stream_df: DataFrame,
    landing: LandingZone,
    pace: TriggerConfig,
    on_error: Callable[[RunOutcome], None] | None = None,
) -> None:
    """Incrementally update all warehouse tables from a stream of pages.

    A failed run is passed to `on_error` and does not terminate the stream.
    """
    warehouse = landing.warehouse

    def load_pages(pages: DataFrame) -> None:
        for outcome in Worker(warehouse, landing.source).sync_each(pages):
            if outcome.error is not None and on_error is not None:
                on_error(outcome)

    def process_batch(_: Warehouse, batch: DataFrame) -> None:
        landing.take_in(batch)
        landing.load_complete_runs(load_pages)

    if warehouse.is_written(landing.waiting_pages):
        landing.load_complete_runs(load_pages)
    # Null out the bodies up front: columns the batch handler does not use are not pruned.
    run_stream("runs", nullify_bodies(stream_df), warehouse, process_batch, pace)
    steps.create_missing_tables(warehouse, tables.CORE_TABLES)


def stream_sync_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    still_landing: bool = False,
    on_error: Callable[[RunOutcome], None] | None = None,
) -> DataFrame:
    """Run the full worker as a streaming query and return the deals fact table with pair counts.

    With a trigger interval, or if `still_landing` is set, only runs with a completion marker are
    loaded and a warning reports the pending ones. Otherwise, all runs in the folder are assumed
    to be complete.
    """
    inputs = InputFolder(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    read_pages = partial(inputs.read, tables.LANDED_PAGES)
    landing = LandingZone(
        warehouse, read_pages, is_final=not (still_landing or pace.interval)
    )
    stream_df = inputs.stream(tables.LANDED_PAGES, pace.files_per_batch)
    run_page_stream(stream_df, landing, pace, on_error)
    return deals_with_pair_counts(warehouse)


def _update_watermarks(warehouse: Warehouse, changed: DataFrame) -> None:
    # Materialize first: the upsert reads its input twice, and a stateful batch should run once.
    with Scratch(warehouse.spark) as scratch:
        warehouse.upsert(RUN_WATERMARKS, scratch.store(changed))


def stream_run_watermarks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each source's watermark and its lag behind the latest run."""
    warehouse = open_warehouse(spark, warehouse_dir)
    watermarks_df = (
        InputFolder(spark, data_dir)
        .stream(tables.SYNC_LOG, pace.files_per_batch)
        .groupBy("source")
        .agg(
            F.max("last_synced_at").alias("last_run_at"),
            run_log.watermark().alias("watermark"),
        )
        .withColumns(
            {
                "is_failing": F.expr("watermark IS DISTINCT FROM last_run_at"),
                "lag_seconds": seconds_between("watermark", "last_run_at"),
            }
        )
    )
    run_stream("run_watermarks", watermarks_df, warehouse, _update_watermarks, pace)
    return warehouse.read(RUN_WATERMARKS)
