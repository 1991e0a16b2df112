"""Run health metrics per source, computed from the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import run_log
from funnelhouse.crm.selection import fetch_since
from funnelhouse.functions.measures import seconds_between
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.operators.ordered import OrderedGroups, max_before
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder


def _runs_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run with its starting `watermark`."""
    runs = run_log.summarize_runs(InputFolder(spark, data_dir).read(tables.SYNC_LOG))
    ordered = OrderedGroups.of(runs, ["source"], ["run_at"])
    return ordered.with_running(watermark=max_before("if(is_ok, run_at, NULL)")).rows


def last_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's watermark, next fetch start and failure count since its last success."""
    sync_log = InputFolder(spark, data_dir).read(tables.SYNC_LOG)
    watermarks = Scratch(spark).store(
        sync_log.groupBy(F.col("source").alias("id")).agg(
            run_log.watermark().alias("last_ok_at")
        )
    )
    failure_counts = (
        add_lookup_columns(
            sync_log.where("status != 'ok'"),
            "source",
            watermarks,
            last_ok_at="last_ok_at",
        )
        .where("last_ok_at IS NULL OR last_synced_at > last_ok_at")
        .groupBy(F.col("source").alias("id"))
        .agg(F.countDistinct("last_synced_at").alias("run_count"))
    )
    return add_lookup_columns(
        watermarks, "id", failure_counts, failed_since="run_count"
    ).select(
        F.col("id").alias("source"),
        "last_ok_at",
        fetch_since(F.col("last_ok_at")).alias("fetch_since"),
        F.expr("coalesce(failed_since, 0) AS failed_since"),
    )


def advance_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log to get each run's fetch start for won deals and its resulting watermark."""
    return _runs_with_watermark(spark, data_dir).select(
        "source",
        "run_at",
        "is_ok",
        fetch_since(F.col("watermark")).alias("fetch_since"),
        F.expr("if(is_ok, run_at, watermark) AS watermark_after"),
    )


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures and the longest gap between successful runs, per source and day."""
    gap_seconds = F.when(F.col("is_ok"), seconds_between("watermark", "run_at"))
    return (
        _runs_with_watermark(spark, data_dir)
        .groupBy("source", F.to_date("run_at").alias("run_date"))
        .agg(
            F.count("*").alias("run_count"),
            F.expr("count_if(NOT is_ok) AS failed_count"),
            F.max(gap_seconds).alias("max_gap_seconds"),
        )
    )


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed runs with its stalled watermark and recovery time.

    Grouping by starting watermark yields exactly one streak plus the successful run that ends it.
    """
    streaks = (
        _runs_with_watermark(spark, data_dir)
        .groupBy("source", "watermark")
        .agg(
            F.expr("min(run_at) AS first_failed_at"),
            F.expr("max(run_at) FILTER (WHERE NOT is_ok) AS last_failed_at"),
            F.expr("count_if(NOT is_ok) AS failed_count"),
            F.expr("max(run_at) FILTER (WHERE is_ok) AS recovered_at"),
        )
    )
    return streaks.where("failed_count > 0").select(
        "source",
        "first_failed_at",
        "last_failed_at",
        "failed_count",
        "watermark",
        "recovered_at",
    )
