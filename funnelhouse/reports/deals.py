"""Reports on the current state of the deals fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.crm.bridges import with_bridge_count
from funnelhouse.functions.casts import MONEY_TYPE
from funnelhouse.functions.measures import (
    SECONDS_PER_DAY,
    amount_with_status,
    count_with_status,
    seconds_between,
)
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.operators.quantiles import decimal_quantiles
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.tables import Table

DEAL_REPORT = Table(
    "deal_report",
    f"id string, name string, status string, won_at timestamp, amount {MONEY_TYPE}, "
    "pipeline_name string, stage_name string, owner_name string, source_name string, "
    "campaign_name string, organization_name string, product_count bigint",
)


def deal_report_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per deal, with its dimension names and product count."""
    inputs = InputFolder(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    deals = with_bridge_count(
        inputs.read(tables.DEALS), inputs.read(tables.DEAL_PRODUCTS), "product_count"
    )
    funnel_dimensions = {
        "pipeline_id": dimensions.FUNNELS,
        "stage_id": dimensions.STAGES,
    }
    for key, dimension in (
        funnel_dimensions | dimensions.DIMENSIONS_BY_OPTIONAL_KEY
    ).items():
        name_column = key.removesuffix("_id") + "_name"
        deals = add_lookup_columns(
            deals, key, dimension.names(inputs), **{name_column: "name"}
        )
    warehouse.replace(DEAL_REPORT, deals)
    return warehouse.read(DEAL_REPORT)


def open_deal_aging(
    spark: SparkSession, data_dir: str, bands: Sequence[int] = (0, 7, 30, 90, 366)
) -> DataFrame:
    """Aggregate ongoing deal counts and amounts by stage and time since the last update.

    `bands` are lower bounds in days. Idle time is measured up to the latest `updated_at` in the
    fact table.
    """
    deals = InputFolder(spark, data_dir).read(tables.DEALS)
    idle_seconds = seconds_between("updated_at", "report_time")
    matching_bands = [
        F.when(idle_seconds >= days * SECONDS_PER_DAY, days) for days in bands
    ]
    return (
        deals.where("status = 'ongoing'")
        .withColumn("report_time", deals.agg(F.max("updated_at")).scalar())
        .withColumn("idle_from_days", F.array_max(F.array(*matching_bands)))
        .groupBy("pipeline_id", "stage_id", "idle_from_days")
        .agg(
            F.count("*").alias("deal_count"),
            F.sum("amount").alias("total_amount"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def source_campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals and revenue by source and campaign, with source and grand totals."""
    per_campaign = (
        InputFolder(spark, data_dir)
        .read(tables.DEALS)
        .groupBy("source_id", "campaign_id")
        .agg(
            F.count("*").alias("deal_count"),
            count_with_status("won"),
            count_with_status("ongoing"),
            amount_with_status("won"),
            amount_with_status("ongoing"),
        )
    )
    # Unlike `rollup`, this processes each deal once and returns a total row even for empty input.
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in per_campaign.columns[2:]
    ]
    per_source = per_campaign.groupBy("source_id").agg(*sums)
    grand_total = per_campaign.agg(*sums)
    return (
        per_campaign.selectExpr("'campaign' AS level", "*")
        .unionByName(
            per_source.selectExpr("'source' AS level", "*"), allowMissingColumns=True
        )
        .unionByName(
            grand_total.selectExpr("'total' AS level", "*"), allowMissingColumns=True
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2_000
) -> DataFrame:
    """Estimate amount quantiles by funnel and status, within a rank error of `1 / accuracy`."""
    priced_deals = (
        InputFolder(spark, data_dir).read(tables.DEALS).where("amount IS NOT NULL")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    stats = decimal_quantiles(
        priced_deals, ["pipeline_id", "status"], "amount", quantiles, accuracy
    )
    return stats.withColumnRenamed("row_count", "deal_count")
