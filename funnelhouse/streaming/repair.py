"""Maintain a deals fact table from streams of deal versions and landed dimensions.

The warehouse stores the validity intervals of each stage's placement in each funnel. A version is
validated against that history using its own `received_at`, so the result does not depend on which
stream is ahead. A version received after an incomplete run stays pending until that run completes.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions, run_log
from funnelhouse.crm.deals import resolve_optional_keys, validate_deals
from funnelhouse.operators.merge import (
    filter_new_rows,
    latest_per_key,
    filter_newer_rows,
)
from funnelhouse.plans import steps
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.pages import PageScan
from funnelhouse.sources.seals import is_before
from funnelhouse.sources.tables import Table, quarter_partition
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.follow import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_idempotent,
    run_stream,
)
from funnelhouse.streaming.landing import LandingZone

SOURCE = "dimension_repair"

# Store the original id next to each optional foreign key so a nulled key can be backfilled later.
_ORIGINAL_KEY_COLUMNS = {
    key: f"named_{key}" for key in dimensions.DIMENSIONS_BY_OPTIONAL_KEY
}
REPAIRED_DEALS = Table(
    "repaired_deals",
    ", ".join(
        [tables.DEALS.schema, "seq bigint", "released_at timestamp"]
        + [f"{original_col} string" for original_col in _ORIGINAL_KEY_COLUMNS.values()]
    ),
    part=quarter_partition("created_at"),
)
PENDING_VERSIONS = Table(
    "waiting_versions",
    "seq bigint, id string, received_at timestamp, payload string, reason string",
    key=("seq",),
)
# A placement is valid for runs in [`since`, `until`). A null `since` means from the beginning.
STAGE_PLACEMENTS = Table(
    "stage_placements",
    "stage_id string, pipeline_id string, since timestamp, until timestamp",
    key=("stage_id", "pipeline_id", "since"),
)
_PLACEMENT_KEY = ["stage_id", "pipeline_id"]


def _update_stage_placements(warehouse: Warehouse, run_at: datetime | None) -> None:
    """Close placements that are no longer in the raw stages and open new ones (SCD Type 2)."""
    history_df = warehouse.read(STAGE_PLACEMENTS)
    previous_df = history_df.where("until IS NULL").withColumn("was_there", F.lit(True))
    stages_df = dimensions.STAGES.members(warehouse)
    current_df = stages_df.selectExpr(
        "id AS stage_id", "pipeline_id", "true AS is_there"
    )
    updated_df = previous_df.join(current_df, _PLACEMENT_KEY, "full").select(
        *_PLACEMENT_KEY,
        F.when(F.col("was_there"), F.col("since")).otherwise(run_at).alias("since"),
        F.when(F.isnull("is_there"), run_at).cast("timestamp").alias("until"),
    )
    warehouse.replace(
        STAGE_PLACEMENTS, history_df.where("until IS NOT NULL").unionByName(updated_df)
    )


def _merge_runs(warehouse: Warehouse, pages: DataFrame) -> None:
    """Merge the dimensions of complete runs. Only the stage history needs one run at a time."""
    spark = warehouse.spark
    per_run_dims = (dimensions.FUNNELS, dimensions.STAGES)
    bulk_dims = tuple(dimensions.DIMENSIONS_BY_OPTIONAL_KEY.values())
    is_dimension_page = F.col("resource").isin(
        [dim.resource for dim in bulk_dims + per_run_dims]
    )
    for runs in run_log.iter_unlogged_run_batches(
        pages, warehouse.read(tables.SYNC_LOG), SOURCE
    ):
        with Scratch(spark) as scratch:
            dimension_pages_df = pages.where(
                F.col("run_at").isin(runs) & is_dimension_page
            )
            scan = PageScan.of(dimension_pages_df, "payload", scratch=scratch)
            load = partial(steps.load_raw_dimension, warehouse)
            run_concurrently(spark, *(partial(load, scan, dim) for dim in bulk_dims))
            for run_at in runs:
                run_scan = scan.where(F.col("run_at") == run_at)
                if any(
                    run_concurrently(
                        spark, *(partial(load, run_scan, dim) for dim in per_run_dims)
                    )
                ):
                    _update_stage_placements(warehouse, run_at)
                steps.log_run(warehouse, run_log.RunOutcome(run_at), SOURCE)


def _validate_versions(
    warehouse: Warehouse, versions_df: DataFrame, first_incomplete_at: datetime | None
) -> DataFrame:
    """Return the versions with the fact columns, `released_at` and any quarantine `reason`."""
    intervals = F.sort_array(F.collect_list(F.struct("since", "until"))).alias("stays")
    placements_df = (
        warehouse.read(STAGE_PLACEMENTS).groupBy(_PLACEMENT_KEY).agg(intervals)
    )
    first_interval_sql = (
        "get(filter(stays, stay -> stay.until IS NULL OR stay.until > received_at), 0)"
    )
    reason = (
        F.when(~F.col("is_complete"), F.col("reason"))
        .when(
            F.isnotnull("unreadable"),
            F.expr("'unreadable_' || split_part(unreadable, ' ', 1)"),
        )
        .when(~is_before("received_at", first_incomplete_at), "run_still_landing")
        .when(F.isnull("stay"), F.col("reason"))
    )
    return (
        validate_deals(versions_df, warehouse)
        .join(placements_df, _PLACEMENT_KEY, "left")
        .withColumn("stay", F.expr(first_interval_sql))
        .withColumn("reason", reason)
        .selectExpr(
            *tables.DEALS.columns,
            *(
                f"{key} AS {original_col}"
                for key, original_col in _ORIGINAL_KEY_COLUMNS.items()
            ),
            "seq",
            "received_at",
            "reason",
            "if(stay.since > received_at, stay.since, NULL) AS released_at",
            "if(reason IS NULL, NULL, payload) AS payload",
        )
    )


def _resolve_late_dimension_keys(warehouse: Warehouse, fact_df: DataFrame) -> DataFrame:
    """Return the fact rows with a nulled foreign key that now resolves, with the key backfilled."""
    unresolved_count_sql = " + ".join(
        f"int(NOT {key} <=> {original_col})"
        for key, original_col in _ORIGINAL_KEY_COLUMNS.items()
    )
    candidates_df = fact_df.withColumn("dangling", F.expr(unresolved_count_sql)).where(
        "dangling > 0"
    )
    restored_df = candidates_df.withColumns(
        {
            key: F.col(original_col)
            for key, original_col in _ORIGINAL_KEY_COLUMNS.items()
        }
    )
    backfilled_df = resolve_optional_keys(restored_df, warehouse).where(
        f"{unresolved_count_sql} < dangling"
    )
    return backfilled_df.drop("dangling")


def repair_batch(warehouse: Warehouse, batch: DataFrame, landing: LandingZone) -> None:
    """Process a micro-batch of landed pages and deal versions.

    A version leaves quarantine only after it is written to the fact table, so a failure between
    the two writes loses no data.
    """
    if not warehouse.is_written(STAGE_PLACEMENTS):
        _update_stage_placements(warehouse, None)
    pages = batch.where("run_at IS NOT NULL")
    if has_pages := not pages.isEmpty():
        landing.take_in(pages)
    first_incomplete_at = landing.load_complete_runs(partial(_merge_runs, warehouse))

    versions_df = batch.where("seq IS NOT NULL").withColumnRenamed("deal_id", "id")
    versions_df = versions_df.select("seq", "id", "received_at", "payload")
    if has_pages:
        versions_df = versions_df.unionByName(
            warehouse.read(PENDING_VERSIONS).drop("reason")
        )
    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.store(
            _validate_versions(warehouse, versions_df, first_incomplete_at)
        )
        fact_df = warehouse.read(REPAIRED_DEALS)
        latest_valid_df = latest_per_key(
            REPAIRED_DEALS.conform(validated_df.where("reason IS NULL")), ["id"], "seq"
        )
        updates_df = resolve_optional_keys(
            filter_newer_rows(fact_df, latest_valid_df, ["id"], "seq"), warehouse
        )
        updates_df = scratch.store(updates_df)
        if has_pages:
            backfilled_df = filter_new_rows(
                updates_df, _resolve_late_dimension_keys(warehouse, fact_df), ["id"]
            )
            updates_df = updates_df.unionByName(scratch.store(backfilled_df))
        warehouse.upsert(REPAIRED_DEALS, updates_df)

        pending_df = PENDING_VERSIONS.conform(
            validated_df.where("reason IS NOT NULL")
        ).distinct()
        if has_pages:
            warehouse.replace(PENDING_VERSIONS, pending_df)
        else:
            append_idempotent(
                warehouse, PENDING_VERSIONS, pending_df, batch=validated_df
            )


def stream_late_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the deals fact table, handling late-arriving dimensions.

    Quarantined versions are released when their stage arrives, and nulled foreign keys are
    backfilled. Each deal has its latest valid version. If that version was quarantined,
    `released_at` is the run that made it valid. Pending versions are in `waiting_versions`.

    With a trigger interval, only runs with a completion marker are merged. Deals in landed pages
    are not loaded, and unparseable values do not fail the stream.
    """
    inputs = InputFolder(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    read_pages = partial(inputs.read, tables.LANDED_PAGES)
    landing = LandingZone(
        warehouse, read_pages, is_final=not trigger_config.interval, source=SOURCE
    )
    pages = inputs.stream(tables.LANDED_PAGES, trigger_config.files_per_batch)
    versions_df = inputs.stream(tables.DEAL_EXPORT, trigger_config.files_per_batch)
    combined_df = pages.unionByName(versions_df, allowMissingColumns=True)
    run_stream(
        SOURCE,
        combined_df,
        warehouse,
        partial(repair_batch, landing=landing),
        trigger_config,
    )
    return warehouse.read(REPAIRED_DEALS).drop(*_ORIGINAL_KEY_COLUMNS.values())
