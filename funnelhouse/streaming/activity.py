"""Derive status change events and daily activity counts from the stream of deal versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields
from funnelhouse.crm.selection import WATERMARK_OVERLAP
from funnelhouse.functions.casts import MONEY_TYPE
from funnelhouse.operators.merge import (
    latest_per_key,
    filter_newer_rows,
    filter_affected_rows,
)
from funnelhouse.operators.ordered import OrderedGroups, lag_row
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.export import distinct_versions
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.tables import Table, month_partition, quarter_partition
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.follow import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_idempotent,
    run_stream,
)

STATUS_CHANGES = Table(
    "status_changes",
    "seq bigint, deal_id string, received_at timestamp, old_status string, new_status string, "
    f"amount {MONEY_TYPE}",
    key=("seq",),
)
LAST_STATUSES = Table(
    "last_statuses",
    "deal_id string, seq bigint, received_at timestamp, status string",
    key=("deal_id",),
    part=quarter_partition("received_at"),
)

DEAL_ACTIVITY = Table(
    "deal_activity",
    "activity_date date, pipeline_id string, version_count bigint, deal_count bigint, "
    "late_count bigint",
    key=("activity_date", "pipeline_id"),
)
DEAL_EDITS = Table(
    "deal_edits",
    "seq bigint, deal_id string, activity_date date, pipeline_id string, is_late boolean",
    key=("seq",),
    part=month_partition("activity_date"),
)


def record_status_changes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch's status changes. Batches must arrive in `seq` order.

    Events are written before the latest statuses, so a failure between the writes loses no events.
    """
    with Scratch(warehouse.spark) as scratch:
        incoming = distinct_versions(
            batch, status=deal_fields.STATUS, amount=deal_fields.AMOUNT
        )
        incoming = scratch.store(incoming)
        existing_statuses = filter_affected_rows(
            incoming, warehouse.read(LAST_STATUSES), ["deal_id"]
        )
        new_versions = filter_newer_rows(
            existing_statuses, incoming, ["deal_id"], "seq"
        )
        timeline = new_versions.unionByName(existing_statuses, allowMissingColumns=True)
        ordered = OrderedGroups.of(timeline, ["deal_id"], ["seq"], scratch)
        changes = (
            ordered.with_running(previous=lag_row("status"))
            .rows.where(
                "previous IS NOT NULL AND status IS DISTINCT FROM previous.status"
            )
            .selectExpr("*", "previous.status AS old_status", "status AS new_status")
        )
        append_idempotent(warehouse, STATUS_CHANGES, changes, batch=incoming)
        statuses = LAST_STATUSES.conform(ordered.rows)
        warehouse.upsert(
            LAST_STATUSES, scratch.store(latest_per_key(statuses, ["deal_id"], "seq"))
        )


def update_deal_activity(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append a batch's new versions, then recompute counts for the affected funnels and dates."""
    versions = distinct_versions(
        batch, updated_at=deal_fields.UPDATED_AT, pipeline_id=deal_fields.FUNNEL
    )
    edits = versions.where("updated_at IS NOT NULL").withColumns(
        {
            "activity_date": F.to_date("updated_at"),
            "is_late": F.col("received_at")
            > F.col("updated_at") + F.lit(WATERMARK_OVERLAP),
        }
    )
    with Scratch(warehouse.spark) as scratch:
        edits = scratch.store(DEAL_EDITS.conform(edits))
        append_idempotent(warehouse, DEAL_EDITS, edits, batch=edits)
        # Safe to collect: there is only one row per calendar date.
        partition_by_date = dict(
            edits.selectExpr("activity_date", DEAL_EDITS.part).distinct().collect()
        )
        partition_edits = warehouse.read(DEAL_EDITS, set(partition_by_date.values()))
        affected_date_edits = partition_edits.where(
            F.col("activity_date").isin(list(partition_by_date))
        )
        counts = (
            filter_affected_rows(edits, affected_date_edits, DEAL_ACTIVITY.key)
            .groupBy(*DEAL_ACTIVITY.key)
            .agg(
                F.count("*").alias("version_count"),
                F.countDistinct("deal_id").alias("deal_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )
        warehouse.upsert(DEAL_ACTIVITY, scratch.store(counts))


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append an event, exactly once, whenever a deal is won, lost, paused or reopened."""
    warehouse = open_warehouse(spark, warehouse_dir)
    stream = InputFolder(spark, data_dir).stream(
        tables.DEAL_EXPORT, trigger.files_per_batch
    )
    run_stream("status_changes", stream, warehouse, record_status_changes, trigger)
    return warehouse.read(STATUS_CHANGES)


def stream_deal_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count edits and edited deals per funnel and day. Late versions count on their event date."""
    warehouse = open_warehouse(spark, warehouse_dir)
    stream = InputFolder(spark, data_dir).stream(
        tables.DEAL_EXPORT, trigger.files_per_batch
    )
    run_stream("deal_activity", stream, warehouse, update_deal_activity, trigger)
    return warehouse.read(DEAL_ACTIVITY)
