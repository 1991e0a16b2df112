"""Audits of CRM data quality and the incremental load, based on the change export."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields, run_log
from funnelhouse.crm.deals import cast_failed_sql, validate_deals
from funnelhouse.crm.selection import WATERMARK_OVERLAP, fetch_since
from funnelhouse.functions.fields import Field, may_contain_word, text
from funnelhouse.functions.measures import month_of, seconds_between
from funnelhouse.operators.lookups import flag_matched
from funnelhouse.operators.ordered import OrderedGroups, max_before
from funnelhouse.sources import tables
from funnelhouse.sources.export import (
    current_seqs,
    current_versions,
    export_rows,
    distinct_versions,
)
from funnelhouse.sources.inputs import InputFolder

# Pre-aggregate sketches into this many groups so that no single task has to merge them all.
_SKETCH_GROUPS = 256


def _flag_current(df: DataFrame, export: DataFrame) -> DataFrame:
    return flag_matched(
        df, "seq", current_seqs(export).selectExpr("seq AS id"), "is_current"
    )


def _field_variant_states(paths: tuple[str, ...]) -> Field:
    """Encode each path variant's state as one letter: `n` (null), `e` (empty) or `v` (value)."""
    state_exprs = (
        f"CASE {text(path).sql} = '' WHEN true THEN 'e' WHEN false THEN 'v' ELSE 'n' END"
        for path in paths
    )
    return replace(text(*paths), sql=f"concat({', '.join(state_exprs)})")


def fallback_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly field path usage per fact column, and empty values that mask a fallback."""
    path_variants = deal_fields.FIELD_PATH_VARIANTS
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    state_counts = (
        distinct_versions(
            export,
            **{
                target: _field_variant_states(paths)
                for target, paths in path_variants.items()
            },
        )
        .groupBy(month_of("received_at").alias("month"), *path_variants)
        .count()
        .unpivot(["month", "count"], list(path_variants), "target", "states")
        .withColumn("from_chosen", F.expr("trim(LEADING 'n' FROM states)"))
    )
    paths_by_target = F.map_from_arrays(
        F.lit(list(path_variants)), F.lit(list(map(list, path_variants.values())))
    )
    selected_path = F.get(
        paths_by_target[F.col("target")], F.expr("length(states) - length(from_chosen)")
    )
    field = F.coalesce(selected_path, F.lit("none")).alias("field")
    return state_counts.groupBy("month", "target", field).agg(
        F.expr("sum(count) AS version_count"),
        F.expr("sum(if(from_chosen LIKE 'e%', count, 0)) AS empty_count"),
        F.expr("sum(if(from_chosen LIKE 'e%v%', count, 0)) AS hidden_count"),
    )


def unreadable_deal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable timestamps and amounts in the export, and whether each would fail a run."""
    inputs = InputFolder(spark, data_dir)
    columns = deal_fields.TYPED_FIELDS
    bad_values_sql = ", ".join(
        f"'{c}', if({cast_failed_sql(c)}, {c}_text, NULL)" for c in columns
    )
    return (
        validate_deals(inputs.read(tables.DEAL_EXPORT), inputs)
        .selectExpr("*", f"explode(map({bad_values_sql})) AS (column_name, bad_value)")
        .where("bad_value IS NOT NULL")
        .selectExpr(
            "seq", "column_name", "deal_id", "bad_value", "is_admitted AS would_fail"
        )
        .distinct()
    )


def out_of_order_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deal versions that arrived out of order and overwrote a newer version.

    If `is_current` is true, no later version arrived, so the deal remains stale.
    """
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    versions = distinct_versions(
        export.drop("received_at"), updated_at=deal_fields.UPDATED_AT
    )
    in_arrival_order = OrderedGroups.of(versions, ["deal_id"], ["seq"])
    with_prior_max = in_arrival_order.with_running(
        newest_before=max_before("updated_at")
    ).rows
    return _flag_current(with_prior_max.where("updated_at < newest_before"), export)


def _late_won_versions(
    inputs: InputFolder, source: str, later_than: timedelta
) -> DataFrame:
    """Return won versions whose arrival lag exceeds `later_than`, with the `watermark` at arrival.

    Versions and successful runs are unioned into one timeline, and the watermark is computed as a
    running maximum. This avoids a range join between each version and all earlier runs.
    """
    is_late = F.col("updated_at") < F.col("received_at") - F.lit(later_than)
    late_versions = distinct_versions(
        inputs.read(tables.DEAL_EXPORT).where(may_contain_word("won")),
        status=deal_fields.STATUS,
        updated_at=deal_fields.UPDATED_AT,
    ).where((F.col("status") == "won") & is_late)
    successful_runs = (
        run_log.summarize_runs(
            run_log.filter_by_source(inputs.read(tables.SYNC_LOG), source)
        )
        .where("is_ok")
        .selectExpr("run_at AS received_at", "run_at")
    )
    # Runs have a null seq, so they sort after versions with the same timestamp.
    timeline = late_versions.unionByName(successful_runs, allowMissingColumns=True)
    ordered = OrderedGroups.of(timeline, [], ["received_at", "seq"])
    return ordered.with_running(watermark=max_before("run_at")).rows.where(
        "seq IS NOT NULL"
    )


def missed_late_changes(
    spark: SparkSession, data_dir: str, source: str = run_log.WORKER_SOURCE
) -> DataFrame:
    """Find changes to won deals that arrived too late for the one-hour watermark overlap."""
    inputs = InputFolder(spark, data_dir)
    missed_changes = (
        _late_won_versions(inputs, source, later_than=WATERMARK_OVERLAP)
        .withColumn("fetch_since", fetch_since(F.col("watermark")))
        .where("updated_at < fetch_since")
        .select("seq", "deal_id", "received_at", "updated_at", "fetch_since")
    )
    return _flag_current(missed_changes, inputs.read(tables.DEAL_EXPORT))


def late_data_overlap(
    spark: SparkSession,
    data_dir: str,
    source: str = run_log.WORKER_SOURCE,
    hours: Sequence[int] = (0, 1, 6, 24, 168, 720),
) -> DataFrame:
    """Count changes to won deals that the source's runs would miss at each watermark overlap."""
    overlaps = {
        overlap_hours: timedelta(hours=overlap_hours) for overlap_hours in hours
    }
    late_versions = _late_won_versions(
        InputFolder(spark, data_dir), source, min(overlaps.values())
    )
    missed_counts = (
        F.struct(
            F.lit(overlap_hours).alias("overlap_hours"),
            F.count_if(
                F.col("updated_at") < fetch_since(F.col("watermark"), overlap)
            ).alias("missed_count"),
        )
        for overlap_hours, overlap in overlaps.items()
    )
    return late_versions.agg(F.array(*missed_counts).alias("outcomes")).select(
        F.inline("outcomes")
    )


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the export's latest versions, by deal count and amount."""
    inputs = InputFolder(spark, data_dir)
    exported = current_versions(
        inputs.read(tables.DEAL_EXPORT),
        export_status=deal_fields.STATUS,
        export_stage_id=deal_fields.STAGE,
        export_amount=deal_fields.AMOUNT,
    )
    match_status = F.expr("""CASE
        WHEN id IS NULL THEN 'not_stored'
        WHEN deal_id IS NULL THEN 'not_exported'
        WHEN status IS DISTINCT FROM export_status THEN 'status_differs'
        WHEN stage_id IS DISTINCT FROM export_stage_id THEN 'stage_differs'
        WHEN amount IS DISTINCT FROM export_amount THEN 'amount_differs'
        ELSE 'same'
    END AS verdict""")
    joined = inputs.read(tables.DEALS).join(exported, F.expr("id = deal_id"), "full")
    return joined.groupBy(match_status, "export_status").agg(
        F.count("*").alias("deal_count"),
        F.sum("amount").alias("stored_amount"),
        F.sum("export_amount").alias("export_amount"),
    )


def approx_arrival_lag(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Summarize arrival lag per month to check whether a one-hour watermark overlap is enough.

    Counts are exact. Quantiles have a relative rank error of at most `1 / accuracy`.
    """
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT).drop("deal_id")
    monthly_stats = (
        distinct_versions(export, updated_at=deal_fields.UPDATED_AT)
        .withColumn("lag", seconds_between("updated_at", "received_at"))
        .groupBy(month_of("received_at").alias("month"))
        .agg(
            F.count("lag").alias("version_count"),
            F.count_if(F.col("lag") > WATERMARK_OVERLAP.total_seconds()).alias(
                "over_hour_count"
            ),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("lags"),
        )
    )
    return monthly_stats.where("version_count > 0").selectExpr(
        "* EXCEPT (lags)",
        "lags[0] AS p50_seconds",
        "lags[1] AS p95_seconds",
        "lags[2] AS p99_seconds",
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find deal, owner and organization ids that account for at least `share` of the export's rows.

    Uses frequent-item sketches in a single pass, without shuffling individual keys. The count error
    is under 5% of the threshold, so no key below 90% of the threshold is reported.
    """
    max_items_tracked = math.ceil(100 / share)
    export = export_rows(
        InputFolder(spark, data_dir).read(tables.DEAL_EXPORT),
        owner_id=deal_fields.OWNER,
        organization_id=deal_fields.ORGANIZATION,
    )
    keys = export.unpivot(
        "seq", ["deal_id", "owner_id", "organization_id"], "key_name", "key_value"
    )
    sketches = (
        keys.withColumn("sketch_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("key_name", "sketch_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                f"approx_top_k_accumulate(coalesce(key_value, ''), {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("key_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
    )
    frequent_keys = sketches.selectExpr(
        "key_name",
        "rows",
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (key_value, row_count)",
    )
    is_hot = F.col("row_count") >= 0.95 * share * F.col("rows")
    return frequent_keys.where(is_hot & (F.col("key_value") != "")).drop("rows")
