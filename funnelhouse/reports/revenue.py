"""Reports on won revenue over time, by owner and by organization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.functions.measures import (
    amount_with_status,
    count_with_status,
    month_of,
)
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.operators.ordered import OrderedGroups, count_before, sum_before
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder


def _read_won_deals(inputs: InputFolder, *required_columns: str) -> DataFrame:
    not_null_filters = (f"{column} IS NOT NULL" for column in required_columns)
    return inputs.read(tables.DEALS).where(
        " AND ".join(["status = 'won'", *not_null_filters])
    )


def won_revenue_rolling(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Aggregate wins and revenue by funnel and month, with rolling totals.

    The rolling window spans `months` calendar months. A funnel has a row for every month from its
    first win through the last win of any funnel.
    """
    wins = (
        _read_won_deals(InputFolder(spark, data_dir), "won_at")
        .groupBy("pipeline_id", F.trunc("won_at", "month").alias("first_day"))
        .agg(count_with_status("won"), amount_with_status("won"))
    )
    calendar = (
        wins.groupBy("pipeline_id")
        .agg(F.min("first_day").alias("since"))
        .withColumn("until", wins.agg(F.max("first_day")).scalar())
        .selectExpr(
            "pipeline_id",
            "explode(sequence(since, until, INTERVAL 1 MONTH)) AS first_day",
        )
    )
    monthly = calendar.join(wins, ["pipeline_id", "first_day"], "left").select(
        "pipeline_id",
        month_of("first_day").alias("month"),
        F.expr("coalesce(won_count, 0) AS won_count"),
        F.expr("coalesce(won_amount, 0) AS won_amount"),
    )
    rolling_window = (
        Window.partitionBy("pipeline_id").orderBy("month").rowsBetween(1 - months, 0)
    )
    return monthly.withColumns(
        {
            "rolling_count": F.sum("won_count").over(rolling_window),
            "rolling_amount": F.sum("won_amount").over(rolling_window),
        }
    )


def owner_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top deal owners by won revenue for each month."""
    inputs = InputFolder(spark, data_dir)
    # Spark applies the window limit before the shuffle, so no partition gets all of a month's owners.
    rank_window = Window.partitionBy("month").orderBy(F.desc("won_amount"), "owner_id")
    top_owners = (
        _read_won_deals(inputs, "won_at", "owner_id")
        .groupBy(month_of("won_at").alias("month"), "owner_id")
        .agg(count_with_status("won"), amount_with_status("won"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
    )
    enriched = add_lookup_columns(
        top_owners, "owner_id", dimensions.USERS.names(inputs), owner_name="name"
    )
    return enriched.select(
        "month", "place", "owner_id", "owner_name", "won_count", "won_amount"
    )


def organization_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organizations by won revenue, with the cumulative revenue share at each rank."""
    inputs = InputFolder(spark, data_dir)
    totals = (
        _read_won_deals(inputs, "organization_id")
        .groupBy("organization_id")
        .agg(
            count_with_status("won"),
            amount_with_status("won"),
            F.max("won_at").alias("last_won_at"),
        )
        .withColumn("largest_first", -F.col("won_amount"))
    )
    names = dimensions.ORGANIZATIONS.names(inputs)
    enriched = add_lookup_columns(
        totals, "organization_id", names, organization_name="name"
    )
    ordered = OrderedGroups.of(enriched, [], ["largest_first", "organization_id"])
    ranked = ordered.with_running(
        ahead=count_before(), amount_ahead=sum_before("won_amount")
    ).rows
    return ranked.withColumn(
        "revenue", ordered.rows.agg(F.sum("won_amount")).scalar()
    ).selectExpr(
        "organization_id",
        "organization_name",
        "won_count",
        "won_amount",
        "last_won_at",
        "ahead + 1 AS place",
        "try_divide(double(amount_ahead + won_amount), double(revenue)) AS running_share",
    )
