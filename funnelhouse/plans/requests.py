"""Plan the API requests that the upstream page fetcher should make for the next run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.crm.arrivals import DEAL_SCOPES, read_snapshot_records
from funnelhouse.crm.dimensions import Dimension
from funnelhouse.crm.run_log import WORKER_SOURCE, read_watermark
from funnelhouse.crm.selection import DEFAULT_RUN_AT, SelectionBounds
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder
from funnelhouse.sources.pages import PAGE_SIZE, PageScan, is_listing


def _get_parent_ids(
    inputs: InputFolder, dimension: Dimension, scan: PageScan
) -> DataFrame:
    landed_ids = read_snapshot_records(scan, dimension.resource).select("id")
    return inputs.read_or_empty(dimension.raw).select("id").union(landed_ids).distinct()


def plan_next_requests(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = DEFAULT_RUN_AT,
    source: str = WORKER_SOURCE,
) -> DataFrame:
    """Return one row per listing to fetch for the run at `run_at`, with time bounds for won deals.

    The listings are independent and can be fetched in parallel. For a new warehouse, the plan
    contains the nine fixed listings. Call this again after the run's funnels and products have
    landed to include the child listings of any newly discovered ones.
    """
    inputs = InputFolder(spark, data_dir)
    bounds = SelectionBounds(
        run_at, read_watermark(inputs.read_or_empty(tables.SYNC_LOG), source)
    )
    is_parent = F.col("resource").isin(
        dimensions.FUNNELS.resource, dimensions.PRODUCTS.resource
    )
    pages = inputs.read_or_empty(tables.LANDED_PAGES)
    scan = PageScan.of(pages.where(is_parent & (F.col("run_at") == run_at)))
    fixed_listings = [
        f"('{dimension.resource}', 'all')"
        for dimension in dimensions.SNAPSHOT_DIMENSIONS
    ]
    fixed_listings += [f"('deals', '{scope}')" for scope in DEAL_SCOPES]
    listings = (
        spark.sql(f"VALUES {', '.join(fixed_listings)} AS listings(resource, scope)")
        .union(
            _get_parent_ids(inputs, dimensions.FUNNELS, scan).selectExpr(
                "'pipeline_stages'", "id"
            )
        )
        .union(
            _get_parent_ids(inputs, dimensions.PRODUCTS, scan).selectExpr(
                "'deal_products'", "id"
            )
        )
    )
    is_won_feed = is_listing("deals", "won")
    return listings.select(
        F.lit(run_at).alias("run_at"),
        "resource",
        "scope",
        F.when(is_won_feed, bounds.closed_since()).alias("closed_since"),
        F.when(is_won_feed, bounds.updated_since()).alias("updated_since"),
        F.when(is_listing("deals"), "updated_at").alias("ascending_by"),
        F.lit(PAGE_SIZE).alias("page_size"),
    )
