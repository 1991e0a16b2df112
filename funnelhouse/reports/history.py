"""Reconstruct deal history from the change export, since upserts overwrite earlier versions.

Versions are ordered by `updated_at`, with `seq` as the tiebreaker, so late-arriving records sort
correctly. Versions with a missing or unparseable `updated_at` cannot be ordered and are dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields
from funnelhouse.functions.measures import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
)
from funnelhouse.operators.absorption import absorption_probabilities
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.operators.merge import latest_per_key
from funnelhouse.operators.ordered import (
    OrderedGroups,
    count_before,
    group_size,
    lead_row,
    lag_row,
)
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.export import export_rows, distinct_versions
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.tables import Table

STAGE_HISTORY = Table(
    "deal_stage_history",
    "deal_id string, period_no bigint, stage_id string, status string, valid_from timestamp, "
    "valid_to timestamp, version_count bigint",
    key=("deal_id", "period_no"),
)


def _build_stage_periods(export: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each deal's contiguous stage and status periods, with the `next` one as a struct."""
    versions = distinct_versions(
        export.drop("received_at"),
        updated_at=deal_fields.UPDATED_AT,
        stage_id=deal_fields.STAGE,
        status=deal_fields.STATUS,
    )
    is_same_state = "stage_id <=> previous.stage_id AND status <=> previous.status"
    return (
        OrderedGroups.of(versions, ["deal_id"], ["updated_at", "seq"], scratch)
        .where("updated_at IS NOT NULL")
        .with_running(
            previous=lag_row("stage_id", "status"),
            place=count_before(),
            size=group_size(),
        )
        .where(f"previous IS NULL OR NOT ({is_same_state})")
        .with_running(
            earlier_periods=count_before(),
            next=lead_row("updated_at", "stage_id", "status", "place"),
        )
        .rows.selectExpr(
            "deal_id",
            "earlier_periods + 1 AS period_no",
            "stage_id",
            "status",
            "updated_at AS valid_from",
            "next.updated_at AS valid_to",
            "coalesce(next.place, size) - place AS version_count",
            "next",
        )
    )


def _moves(export: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per stage or status transition of an ongoing deal."""
    completed_periods = _build_stage_periods(export, scratch).where(
        "status = 'ongoing' AND stage_id IS NOT NULL AND next IS NOT NULL"
    )
    return completed_periods.select(
        "deal_id",
        F.col("stage_id").alias("from_stage_id"),
        F.col("next.stage_id").alias("to_stage_id"),
        F.col("next.status").alias("to_status"),
        micros_between("valid_from", "valid_to").alias("micros"),
    )


def deal_stage_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row for each period that a deal spent in one stage and status."""
    warehouse = open_warehouse(spark, warehouse_dir)
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    with Scratch(spark) as scratch:
        warehouse.replace(STAGE_HISTORY, _build_stage_periods(export, scratch))
    return warehouse.read(STAGE_HISTORY)


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and mean days in stage for each transition of ongoing deals."""
    scratch = Scratch(spark)
    transitions = scratch.store(
        _moves(InputFolder(spark, data_dir).read(tables.DEAL_EXPORT), scratch)
        .groupBy("from_stage_id", "to_stage_id", "to_status")
        .agg(
            F.count("*").alias("move_count"),
            F.countDistinct("deal_id").alias("deal_count"),
            (F.avg("micros") / (MICROS_PER_SECOND * SECONDS_PER_DAY)).alias(
                "mean_days"
            ),
        )
    )
    exits = (
        transitions.groupBy("from_stage_id").sum("move_count").toDF("id", "exit_count")
    )
    return add_lookup_columns(
        transitions, "from_stage_id", exits, exit_count="exit_count"
    ).selectExpr(
        "* EXCEPT (mean_days, exit_count)",
        "move_count / exit_count AS share",
        "mean_days",
    )


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stage's win probability from the observed transitions, including cycles."""
    scratch = Scratch(spark)
    transitions = _moves(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT), scratch
    ).selectExpr(
        "from_stage_id AS state",
        "to_status <=> 'won' AS succeeds",
        "if(to_status = 'ongoing', to_stage_id, NULL) AS next_state",
    )
    return absorption_probabilities(transitions, scratch).selectExpr(
        "id AS stage_id", "weight AS move_count", "chance AS win_probability"
    )


def _month_number(month: str) -> int:
    first_day = datetime.strptime(month, "%Y-%m")
    return first_day.year * 12 + first_day.month - 1


def open_deals_month_end(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2023-07",
    last_month: str = "2025-06",
) -> DataFrame:
    """Compute month-end snapshots of ongoing deal counts and amounts by funnel."""
    first_month_no = _month_number(first_month)
    last_month_no = _month_number(last_month)
    versions = export_rows(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT),
        updated_at=deal_fields.UPDATED_AT,
        status=deal_fields.STATUS,
        pipeline_id=deal_fields.FUNNEL,
        amount=deal_fields.AMOUNT,
    )
    # Clamp earlier versions to the first month, since one may still be current at that month's end.
    by_month = (
        versions.selectExpr(
            "*", "year(updated_at) * 12 + month(updated_at) - 1 AS month_no"
        )
        .where(f"month_no <= {last_month_no}")
        .selectExpr(
            "deal_id",
            f"greatest(month_no, {first_month_no}) AS since",
            "struct(updated_at, seq) AS recency",
            "status",
            "pipeline_id",
            "amount",
        )
    )
    # After deduplication, a deal has at most one row per month, however many versions it has.
    until = F.lead("since", default=last_month_no + 1).over(
        Window.partitionBy("deal_id").orderBy("since")
    )
    return (
        latest_per_key(by_month, ["deal_id", "since"], "recency")
        .withColumn("until", until)
        .where("status = 'ongoing'")
        .selectExpr(
            "explode(sequence(since, until - 1)) AS month_no", "pipeline_id", "amount"
        )
        .groupBy("month_no", "pipeline_id")
        .agg(F.count("*").alias("open_count"), F.sum("amount").alias("open_amount"))
        .selectExpr(
            "format_string('%04d-%02d', month_no div 12, month_no % 12 + 1) AS month",
            "* EXCEPT (month_no)",
        )
    )
