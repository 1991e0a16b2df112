"""Incrementally update deal tables from the stream of deal versions.

Deal state never expires, so it is kept in tables rather than Spark's state store. A deal's row is
replaced only by a version with a higher `seq` than the last one applied, so duplicates, arrival
order and batch boundaries do not affect the result. For tables that batch jobs also write, the
stream tracks the last applied `seq` in a separate narrow table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.crm.arrivals import promote_deal_columns
from funnelhouse.crm.deals import resolve_optional_keys, validate_deals
from funnelhouse.crm.metrics import (
    aggregate_deal_totals,
    with_month,
    with_dimension_names,
)
from funnelhouse.functions.casts import MONEY_TYPE
from funnelhouse.operators.merge import (
    filter_new_rows,
    latest_per_key,
    filter_newer_rows,
    filter_affected_rows,
    upsert,
)
from funnelhouse.plans import steps
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.tables import Store, Table, quarter_partition
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.follow import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_idempotent,
    run_stream,
)

_SEQ_SCHEMA = "id string, seq bigint, synced_at timestamp"
RAW_DEAL_SEQS = Table("raw_deal_seqs", _SEQ_SCHEMA, part=quarter_partition("synced_at"))
DEAL_SEQS = Table("deal_seqs", _SEQ_SCHEMA, part=quarter_partition("synced_at"))
QUARANTINED_VERSIONS = Table(
    "quarantined_versions",
    "seq bigint, id string, reason string, payload string",
    key=("seq",),
)
_GROUP_SCHEMA = "pipeline_id string, stage_id string, status string, month string"
COUNTED_DEALS = Table(
    "counted_deals",
    f"id string, seq bigint, {_GROUP_SCHEMA}, amount {MONEY_TYPE}",
    part="month",
)
COUNTED_GROUPS = Table(
    "counted_groups",
    f"{_GROUP_SCHEMA}, deal_count bigint, total_amount {MONEY_TYPE}",
    tables.DEAL_METRICS.key,
)


def _upsert_if_newer(
    warehouse: Warehouse, table: Table, seqs: Table, latest: DataFrame
) -> None:
    """Upsert the rows of `latest` (one per deal) whose `seq` exceeds the last one applied.

    Rows are written before their `seq`, so they are reapplied after a failure between the writes.
    """
    with Scratch(warehouse.spark) as scratch:
        updates = scratch.store(latest)
        if warehouse.is_written(seqs):
            updates = scratch.store(
                filter_newer_rows(warehouse.read(seqs), updates, ["id"], "seq")
            )
        warehouse.upsert(table, updates)
        warehouse.upsert(seqs, updates)


def _records(batch: DataFrame) -> DataFrame:
    return batch.selectExpr(
        "deal_id AS id", "seq", "received_at AS synced_at", "payload"
    )


def upsert_raw_versions(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch of deal versions into the raw deals table."""
    latest = latest_per_key(_records(batch), ["id"], "seq")
    _upsert_if_newer(
        warehouse, tables.RAW_DEALS, RAW_DEAL_SEQS, promote_deal_columns(latest)
    )


def normalize_versions(
    warehouse: Warehouse, batch: DataFrame, dimensions: Store
) -> None:
    """Upsert a batch's valid versions into the fact table and quarantine the invalid ones."""
    with Scratch(warehouse.spark) as scratch:
        valid_df, invalid_df = steps.split_deals_by_validity(
            dimensions, _records(batch), scratch
        )
        latest = resolve_optional_keys(
            latest_per_key(valid_df, ["id"], "seq"), dimensions
        )
        quarantined = QUARANTINED_VERSIONS.conform(invalid_df).distinct()
        run_concurrently(
            warehouse.spark,
            partial(_upsert_if_newer, warehouse, tables.DEALS, DEAL_SEQS, latest),
            partial(
                append_idempotent,
                warehouse,
                QUARANTINED_VERSIONS,
                quarantined,
                batch=invalid_df,
            ),
        )


def update_deal_metrics(
    warehouse: Warehouse, batch: DataFrame, dimensions: Store
) -> None:
    """Reaggregate the groups that a batch's valid versions move deals from or to, and publish.

    Groups are written before deals, so both are recomputed after a failure between the writes.
    """
    group_key = COUNTED_GROUPS.key
    valid_df = with_month(
        validate_deals(_records(batch), dimensions).where("reason IS NULL")
    )
    with Scratch(warehouse.spark) as scratch:
        latest = scratch.store(
            latest_per_key(COUNTED_DEALS.conform(valid_df), ["id"], "seq")
        )
        updates = scratch.store(
            filter_newer_rows(warehouse.read(COUNTED_DEALS), latest, ["id"], "seq")
        )
        partitions = warehouse.parts_touched_by(COUNTED_DEALS, updates)
        existing = warehouse.read(COUNTED_DEALS, partitions)
        affected_groups = (
            filter_affected_rows(updates, existing, ["id"])
            .unionByName(updates)
            .select(*group_key)
            .distinct()
        )
        recomputed_groups = aggregate_deal_totals(
            filter_affected_rows(
                affected_groups, upsert(existing, updates, ["id"]), group_key
            )
        )
        unchanged_groups = filter_new_rows(
            affected_groups, warehouse.read(COUNTED_GROUPS), group_key
        )
        warehouse.replace(
            COUNTED_GROUPS, unchanged_groups.unionByName(recomputed_groups)
        )
        warehouse.rewrite(
            COUNTED_DEALS, partitions, lambda deals: upsert(deals, updates, ["id"])
        )
    warehouse.replace(
        tables.DEAL_METRICS,
        with_dimension_names(warehouse.read(COUNTED_GROUPS), dimensions),
    )


def stream_upsert_raw_deals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert streamed versions into the raw deals table, keeping the highest `seq` per deal."""
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    stream = InputFolder(spark, data_dir).stream(
        tables.DEAL_EXPORT, trigger.files_per_batch
    )
    run_stream("raw_deals", stream, warehouse, upsert_raw_versions, trigger)
    return warehouse.read(tables.RAW_DEALS)


def stream_normalize_deals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the deals fact table with each deal's latest valid version.

    Rejected or malformed versions are written only to `quarantined_versions`.
    """
    inputs = InputFolder(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    stream = inputs.stream(tables.DEAL_EXPORT, trigger.files_per_batch)
    run_stream(
        "deals",
        stream,
        warehouse,
        partial(normalize_versions, dimensions=inputs),
        trigger,
    )
    return warehouse.read(tables.DEALS).join(
        warehouse.read(DEAL_SEQS).drop("synced_at"), "id"
    )


def stream_deal_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update deal metrics, retracting changed deals from their previous groups."""
    inputs = InputFolder(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    stream = inputs.stream(tables.DEAL_EXPORT, trigger.files_per_batch)
    run_stream(
        "deal_metrics",
        stream,
        warehouse,
        partial(update_deal_metrics, dimensions=inputs),
        trigger,
    )
    return warehouse.read(tables.DEAL_METRICS)
