"""Serve the worker's deal requests from an unfiltered export instead of the CRM API.

Only the current version of each deal is used. Unparseable timestamps match no time filter and do
not raise an error.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields, dimensions, selection
from funnelhouse.crm.arrivals import DEAL_SCOPES
from funnelhouse.crm.run_log import WORKER_SOURCE, read_watermark
from funnelhouse.crm.selection import DEFAULT_RUN_AT, SelectionBounds
from funnelhouse.operators.lookups import filter_matched
from funnelhouse.operators.ordered import OrderedGroups, count_before
from funnelhouse.sources import tables
from funnelhouse.sources.export import current_versions
from funnelhouse.sources.inputs import InputFolder
from funnelhouse.sources.pages import PAGE_SIZE
from funnelhouse.sources.tables import Store


def select_won_window(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return the won deals an initial load fetches: those closed in the 366 days before the run."""
    deals = current_versions(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT),
        status=deal_fields.STATUS,
        closed_at=deal_fields.CLOSED_AT,
        amount=deal_fields.AMOUNT,
    )
    selected = deals.where(SelectionBounds(run_at).takes_won())
    return selected.select("deal_id", "seq", "closed_at", "amount")


def select_incremental_deals(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    source: str = WORKER_SOURCE,
) -> DataFrame:
    """Return the next batch: ongoing deals, plus won deals updated since roughly the watermark."""
    inputs = InputFolder(spark, data_dir)
    bounds = SelectionBounds(
        run_at, read_watermark(inputs.read(tables.SYNC_LOG), source)
    )
    deals = current_versions(inputs.read(tables.DEAL_EXPORT), **selection.FIELDS)
    selected = deals.where(bounds.takes())
    return selected.selectExpr("deal_id", "status AS scope", "seq", "updated_at")


def exported_product_pairs(export: DataFrame, store: Store) -> DataFrame:
    """Explode current deal versions into one row per deal and known product, with deal `status`."""
    deals = current_versions(
        export, status=deal_fields.STATUS, products=deal_fields.PRODUCTS
    )
    pairs = deals.selectExpr(
        "explode(array_distinct(products)) AS product_id", "deal_id", "status"
    )
    return filter_matched(pairs, "product_id", dimensions.PRODUCTS.members(store))


def select_deals_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals for each stored product in one pass instead of one request per product."""
    inputs = InputFolder(spark, data_dir)
    return exported_product_pairs(inputs.read(tables.DEAL_EXPORT), inputs)


def order_deal_feed(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Sort the won and ongoing deal feeds by ascending update time and paginate each feed."""
    deals = current_versions(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT),
        scope=deal_fields.STATUS,
        updated_at=deal_fields.UPDATED_AT,
    )
    feeds = deals.where(F.col("scope").isin(*DEAL_SCOPES)).drop("seq")
    ordered = OrderedGroups.of(feeds, ["scope"], ["updated_at", "deal_id"])
    return ordered.with_running(place=count_before()).rows.selectExpr(
        "scope",
        f"place div {page_size:d} + 1 AS page_no",
        f"cast(place % {page_size:d} AS int) AS pos",
        "deal_id",
        "updated_at",
    )
