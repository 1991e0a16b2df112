"""Load deals from an unfiltered change export instead of landed pages.

Rows are timestamped with `run_at`, which defaults to the current time except in trial runs.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields, selection
from funnelhouse.crm.arrivals import promote_deal_columns
from funnelhouse.crm.deals import resolve_optional_keys, validate_deals
from funnelhouse.crm.run_log import WORKER_SOURCE, RunOutcome, read_watermark
from funnelhouse.crm.selection import SelectionBounds, resolve_run_at
from funnelhouse.functions.measures import count_with_status
from funnelhouse.operators.lookups import add_lookup_columns, flag_matched
from funnelhouse.plans import steps
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.plans.export_selections import exported_product_pairs
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.export import current_payloads_where
from funnelhouse.sources.inputs import InputFolder, open_warehouse

logger = logging.getLogger(__name__)


def _selected_raw_deals(export: DataFrame, bounds: SelectionBounds) -> DataFrame:
    """Return the current deal versions within the selection bounds, in the raw deals schema."""
    selected = current_payloads_where(
        export, bounds.takes(), **selection.FIELDS | deal_fields.PROMOTED_FIELDS
    )
    return selected.withColumn("synced_at", F.lit(bounds.run_at)).select(
        tables.RAW_DEALS.columns
    )


def sync_deals_from_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
    source: str = WORKER_SOURCE,
) -> DataFrame:
    """Run one incremental deal load against the export, log it, and return the raw deals."""
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    run_at = resolve_run_at(run_at, warehouse_dir)
    bounds = SelectionBounds(
        run_at, read_watermark(warehouse.read(tables.SYNC_LOG), source)
    )
    with Scratch(spark) as scratch:
        batch = scratch.store(_selected_raw_deals(export, bounds))
        counts = batch.agg(count_with_status("won"), count_with_status("ongoing"))
        _, (won, ongoing) = run_concurrently(
            spark,
            lambda: steps.merge_raw_deals(warehouse, batch, scratch),
            counts.first,
        )
    logger.info(
        "run %s selected %d won and %d ongoing deals", run_at.isoformat(), won, ongoing
    )
    steps.create_missing_tables(warehouse, [tables.RAW_DEALS])
    if bounds.watermark != run_at:
        steps.log_run(warehouse, RunOutcome(run_at), source)
    return warehouse.read(tables.RAW_DEALS)


def backfill_from_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Rebuild the raw deals, fact and metrics tables from the export, and return the metrics.

    Rejected or unparseable deals are written to `quarantined_deals` and do not fail the backfill.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    initial_bounds = SelectionBounds(resolve_run_at(run_at, warehouse_dir))
    warehouse.replace(tables.RAW_DEALS, _selected_raw_deals(export, initial_bounds))
    with Scratch(spark) as scratch:
        raw_deals = warehouse.read(tables.RAW_DEALS).select("id", "payload")
        valid, invalid = steps.split_deals_by_validity(warehouse, raw_deals, scratch)
        run_concurrently(
            spark,
            lambda: warehouse.replace(
                tables.DEALS, resolve_optional_keys(valid, warehouse)
            ),
            lambda: warehouse.replace(tables.QUARANTINED_DEALS, invalid),
        )
    steps.refresh_metrics(warehouse)
    return warehouse.read(tables.DEAL_METRICS)


def sync_lost_deals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    statuses: Sequence[str] = ("lost", "paused"),
    run_at: datetime | None = None,
) -> DataFrame:
    """Load lost and paused deals from the export so that they no longer appear as ongoing.

    The worker never fetches these deals. They are upserted into the raw deals and, if valid, into
    the fact table. Unparseable deals update neither table. Both unparseable and rejected deals are
    written to `quarantined_deals`. Returns the full fact table with `previous_status`, `refreshed`
    and `raw_status` columns added.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    scratch = Scratch(spark)
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    status_filter = F.col("status").isin(*statuses)
    current_deals = current_payloads_where(
        export, status_filter, status=deal_fields.STATUS
    )
    validated = scratch.store(validate_deals(current_deals, warehouse))
    parseable = validated.where("unreadable IS NULL").select("id", "payload")
    batch = parseable.withColumn(
        "synced_at", F.lit(resolve_run_at(run_at, warehouse_dir))
    )
    steps.merge_raw_deals(
        warehouse, scratch.store(promote_deal_columns(batch)), scratch
    )

    old_fact = warehouse.read(tables.DEALS)
    valid = validated.where("reason IS NULL").select(tables.DEALS.columns)
    valid = scratch.store(resolve_optional_keys(valid, warehouse))
    run_concurrently(
        spark,
        lambda: warehouse.upsert(tables.DEALS, valid),
        lambda: warehouse.upsert(
            tables.QUARANTINED_DEALS, validated.where("reason IS NOT NULL")
        ),
        lambda: steps.create_missing_tables(warehouse, [tables.RAW_DEALS]),
    )
    fact = add_lookup_columns(
        warehouse.read(tables.DEALS), "id", old_fact, previous_status="status"
    )
    fact = flag_matched(fact, "id", valid, "refreshed")
    return add_lookup_columns(
        fact, "id", warehouse.read(tables.RAW_DEALS), raw_status="status"
    )


def sync_deal_products_from_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load raw deal-product pairs from the export's product arrays and extend the bridge table."""
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    pairs = exported_product_pairs(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT), warehouse
    )
    synced_at = F.lit(resolve_run_at(run_at, warehouse_dir))
    steps.load_deal_products(warehouse, pairs.withColumn("synced_at", synced_at))
    return warehouse.read(tables.DEAL_PRODUCTS)
