"""Select the landed records for each raw table and define their arrival order.

Records gain two columns: `synced_at`, the start time of their run, and the sort key `arrival`.
Deduplication keeps the record with the highest `arrival` per id, even if it is an older version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields
from funnelhouse.functions.fields import read_fields
from funnelhouse.operators.merge import latest_per_key
from funnelhouse.sources.pages import PageScan, is_listing

# Deal feeds, in load order within a run.
DEAL_SCOPES = ("won", "ongoing")

_LISTING_ORDER_COLUMNS = ("shard", "page_no", "pos")


def _read_ordered_records(scan: PageScan, *listing_order: Column | str) -> DataFrame:
    arrival_order = F.struct("run_at", *listing_order, *_LISTING_ORDER_COLUMNS)
    records = scan.records()
    return records.withColumns({"synced_at": F.col("run_at"), "arrival": arrival_order})


def read_snapshot_records(scan: PageScan, *resources: str) -> DataFrame:
    """Read the records of resources that every run extracts as a full snapshot."""
    return _read_ordered_records(
        scan.where(F.col("resource").isin(*resources) & (F.col("scope") == "all"))
    )


def read_deal_records(scan: PageScan) -> DataFrame:
    """Read won deals, then ongoing deals, skipping any run whose won listing failed."""
    failed_runs = (
        scan.where(is_listing("deals", "won")).failed_listings().select("run_at")
    )
    deal_scan = scan.where(is_listing("deals", *DEAL_SCOPES))
    eligible_scan = deal_scan.join(failed_runs, ["run_at"], "left_anti")
    return _read_ordered_records(
        eligible_scan, F.expr("scope = 'ongoing' AS is_ongoing")
    )


def read_listed_funnels(scan: PageScan) -> DataFrame:
    """Return each run's funnels as `run_at`, `scope` and `funnel_place` (last listing position)."""
    funnels = scan.where(is_listing("pipelines", "all")).records()
    last_position = F.max(F.struct(*_LISTING_ORDER_COLUMNS)).alias("funnel_place")
    return funnels.groupBy("run_at", F.col("id").alias("scope")).agg(last_position)


def read_stage_records(scan: PageScan) -> DataFrame:
    """Read the stages of funnels listed in the same run, with `arrival` following funnel order.

    `pipeline_id` is the funnel that a stage was listed under, regardless of its payload.
    """
    stage_scan = scan.where(is_listing("pipeline_stages"))
    matched_scan = stage_scan.join(
        read_listed_funnels(scan), ["run_at", "scope"], "inner"
    )
    return _read_ordered_records(matched_scan, "funnel_place").withColumn(
        "pipeline_id", F.col("scope")
    )


def scan_product_listings(scan: PageScan, products: DataFrame) -> PageScan:
    """Filter the scan to the deal listings of the stored products."""
    product_scopes = products.selectExpr("id AS scope")
    return scan.where(is_listing("deal_products")).join(
        product_scopes, ["scope"], "left_semi"
    )


def extract_deal_product_pairs(listings: PageScan) -> DataFrame:
    """Return distinct (`deal_id`, `product_id`) pairs with their latest run as `synced_at`."""
    records = listings.records()
    pairs = records.selectExpr("id AS deal_id", "scope AS product_id", "run_at")
    return pairs.groupBy("deal_id", "product_id").agg(
        F.max("run_at").alias("synced_at")
    )


def promote_deal_columns(deals: DataFrame) -> DataFrame:
    """Promote five payload fields to top-level columns so that raw deals can be filtered on them."""
    return read_fields(deals, **deal_fields.PROMOTED_FIELDS)


def get_latest_raw_deals(scan: PageScan, *group_columns: str) -> DataFrame:
    """Return the last record to arrive for each deal as a raw deal, optionally per `group_columns`."""
    landed = read_deal_records(scan).select("id", "payload", "synced_at", "arrival")
    return promote_deal_columns(
        latest_per_key(landed, ["id", *group_columns], "arrival").drop("arrival")
    )
