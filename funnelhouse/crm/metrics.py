"""Standard metrics: deal count and total amount per funnel stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.functions.measures import month_of
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.sources import tables
from funnelhouse.sources.tables import Store


def with_month(deals: DataFrame) -> DataFrame:
    """Add the reporting `month`: when the deal closed, falling back to when it was created."""
    return deals.withColumn(
        "month", F.coalesce(month_of("won_at"), month_of("created_at"))
    )


def aggregate_deal_totals(deals: DataFrame) -> DataFrame:
    """Compute the deal count and exact total amount per funnel, stage, status and `month`."""
    grouped = deals.groupBy(*tables.DEAL_METRICS.key)
    return grouped.agg(
        F.count("*").alias("deal_count"), F.sum("amount").alias("total_amount")
    )


def with_dimension_names(totals: DataFrame, store: Store) -> DataFrame:
    """Join funnel and stage names onto the totals, keeping unmatched rows."""
    totals = add_lookup_columns(
        totals, "pipeline_id", dimensions.FUNNELS.names(store), pipeline_name="name"
    )
    totals = add_lookup_columns(
        totals, "stage_id", dimensions.STAGES.names(store), stage_name="name"
    )
    return totals.select(tables.DEAL_METRICS.columns)


def deal_metrics(deals: DataFrame, store: Store) -> DataFrame:
    return with_dimension_names(aggregate_deal_totals(with_month(deals)), store)
