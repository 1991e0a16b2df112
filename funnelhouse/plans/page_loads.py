"""Load a single resource from all landed runs in one batch.

Each job starts from the stored tables in `data_dir`, writes to `warehouse_dir`, and records what
it received in `listing_reports`. Failed listings are skipped and do not fail the job.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import arrivals, dimensions
from funnelhouse.crm.dimensions import Dimension
from funnelhouse.operators.lookups import flag_matched, filter_matched
from funnelhouse.plans import steps
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.pages import PageScan, is_listing
from funnelhouse.sources.warehouse import Warehouse


def _read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read(tables.LANDED_PAGES)


def _load_and_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    listing_filter: Column,
    loader: Callable[[Warehouse, PageScan], None],
) -> Warehouse:
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    with Scratch(spark) as scratch:
        scan = PageScan.of(
            _read_landed_pages(spark, data_dir).where(listing_filter),
            "payload",
            scratch=scratch,
        )
        run_concurrently(
            spark,
            partial(loader, warehouse, scan),
            partial(steps.report_listings, warehouse, scan),
        )
    return warehouse


def _sync_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    """Load a dimension and return its typed rows with the raw table's timestamp columns."""
    loader = partial(steps.load_dimensions, in_order=[dimension])
    listing_filter = is_listing(dimension.resource, "all")
    warehouse = _load_and_report(spark, data_dir, warehouse_dir, listing_filter, loader)
    steps.create_missing_tables(warehouse, [dimension.raw])
    timestamp_cols = [
        name for name in ("synced_at", "updated_at") if name in dimension.raw.columns
    ]
    return dimension.normalize(warehouse).select(
        *dimension.typed.columns, *timestamp_cols
    )


def sync_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the users. A missing active flag defaults to true; an unparseable one fails the job."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.USERS)


def sync_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the products."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.PRODUCTS)


def sync_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the deal sources."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.SOURCES)


def sync_campaigns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the campaigns."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.CAMPAIGNS)


def sync_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the organizations."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.ORGANIZATIONS)


def sync_contacts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the contacts. An empty job title becomes null."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.CONTACTS)


def sync_funnels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales funnels with their display position. An unparseable position fails the job."""
    return _sync_snapshot(spark, data_dir, warehouse_dir, dimensions.FUNNELS)


def sync_funnel_stages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the funnels and then their stages, and return the stages of known funnels."""
    listing_filter = is_listing("pipelines", "all") | is_listing("pipeline_stages")
    loader = partial(
        steps.load_dimensions, in_order=[dimensions.FUNNELS, dimensions.STAGES]
    )
    warehouse = _load_and_report(spark, data_dir, warehouse_dir, listing_filter, loader)
    steps.create_missing_tables(warehouse, [tables.RAW_FUNNELS, tables.RAW_STAGES])
    return dimensions.STAGES.normalize(warehouse).select(
        *tables.STAGES.columns, "synced_at"
    )


def sync_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the landed won and ongoing deals into the raw deals table and return that table."""
    listing_filter = is_listing("deals", *arrivals.DEAL_SCOPES)
    warehouse = _load_and_report(
        spark, data_dir, warehouse_dir, listing_filter, steps.load_raw_deals
    )
    steps.create_missing_tables(warehouse, [tables.RAW_DEALS])
    return warehouse.read(tables.RAW_DEALS)


def sync_deal_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new pairs from each product's deal listings into the deal-product bridge table.

    Returns the bridge table, with `in_raw` flagging the pairs still listed in the latest run.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    pages = _read_landed_pages(spark, data_dir)
    # Use the latest run even if it has no product listings, in which case the raw table is emptied.
    is_latest_run = F.col("synced_at") == pages.agg(F.max("run_at")).scalar()
    with Scratch(spark) as scratch:
        scan = PageScan.of(pages.where(is_listing("deal_products")), scratch=scratch)
        listings = arrivals.scan_product_listings(
            scan, dimensions.PRODUCTS.members(warehouse)
        )
        pairs = scratch.store(arrivals.extract_deal_product_pairs(listings))
        run_concurrently(
            spark,
            partial(
                warehouse.replace, tables.RAW_DEAL_PRODUCTS, pairs.where(is_latest_run)
            ),
            partial(steps.extend_product_bridge, warehouse, pairs),
            partial(steps.report_listings, warehouse, listings),
        )
    join_keys = list(tables.DEAL_PRODUCTS.key)
    bridge = warehouse.read(tables.DEAL_PRODUCTS)
    raw = warehouse.read(tables.RAW_DEAL_PRODUCTS)
    return bridge.join(raw, join_keys, "left").selectExpr(
        *join_keys, "synced_at IS NOT NULL AS in_raw"
    )


def prune_deal_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the deal-product bridge table with each product's latest successful listing.

    Products with no successful listing keep their pairs, so a failed request causes no data loss.
    Returns all pairs from the old and new bridge tables, labeled `kept`, `added` or `removed`.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    scan = PageScan.of(
        _read_landed_pages(spark, data_dir).where(is_listing("deal_products"))
    )
    latest_scan = arrivals.scan_product_listings(
        scan, dimensions.PRODUCTS.members(warehouse)
    ).latest_sound()
    incoming = filter_matched(
        arrivals.extract_deal_product_pairs(latest_scan),
        "deal_id",
        warehouse.read(tables.DEALS),
    )
    relisted_ids = scan.scratch.store(
        latest_scan.sound_listings().selectExpr("scope AS id")
    )
    existing = flag_matched(
        warehouse.read(tables.DEAL_PRODUCTS), "product_id", relisted_ids, "is_relisted"
    )
    change_expr = """CASE
        WHEN is_relisted IS NULL THEN 'added'
        WHEN is_relisted AND synced_at IS NULL THEN 'removed'
        ELSE 'kept'
    END AS change"""
    join_keys = list(tables.DEAL_PRODUCTS.key)
    changes = scan.scratch.store(
        existing.join(incoming, join_keys, "full").selectExpr(*join_keys, change_expr)
    )
    warehouse.replace(tables.DEAL_PRODUCTS, changes.where("change != 'removed'"))
    return changes
