"""The run log, which also serves as the checkpoint for incremental loads.

A source's *watermark* is the start time of its last successful run. A failed run never advances
it, so the next run fetches the data that the failed run missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORKER_SOURCE = "worker"

# Process a large backlog in batches to limit the scratch space needed to scan it.
RUNS_PER_BATCH = 48

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert `unix_micros` to a UTC datetime. Collected timestamps use ambiguous local time."""
    return _EPOCH + timedelta(microseconds=micros)


@dataclass(frozen=True)
class RunOutcome:
    """The outcome of the run that started at `run_at`."""

    run_at: datetime
    error: str | None = None

    @property
    def status(self) -> str:
        return "ok" if self.error is None else "error"

    def log_row(self, spark: SparkSession, source: str) -> DataFrame:
        return spark.range(1, numPartitions=1).select(
            F.lit(source).alias("source"),
            F.lit(self.run_at).alias("last_synced_at"),
            F.lit(self.status).alias("status"),
            F.lit(self.error).cast("string").alias("error_message"),
        )


def watermark() -> Column:
    """Aggregate log rows to the start time of the last successful run."""
    return F.expr("max(last_synced_at) FILTER (WHERE status = 'ok')")


def filter_by_source(log: DataFrame, source: str) -> DataFrame:
    return log.where(F.col("source") == source)


def read_watermark(log: DataFrame, source: str) -> datetime | None:
    """Return the source's watermark, or None if it has no successful run yet."""
    micros = filter_by_source(log, source).agg(F.unix_micros(watermark())).first()[0]
    return None if micros is None else from_micros(micros)


def filter_unlogged_rows(df: DataFrame, log: DataFrame, source: str) -> DataFrame:
    """Return rows whose `run_at` has no log entry for the source, successful or failed."""
    logged = filter_by_source(log, source).selectExpr("last_synced_at AS run_at")
    return df.join(logged.distinct(), "run_at", "left_anti")


def iter_unlogged_run_batches(
    pages: DataFrame, log: DataFrame, source: str, batch_size: int = RUNS_PER_BATCH
) -> Iterator[list[datetime]]:
    """Yield batches of the run times in `pages` that the source has not logged, oldest first."""
    unlogged = filter_unlogged_rows(pages.select("run_at").distinct(), log, source)
    remaining = unlogged = unlogged.select(F.unix_micros("run_at").alias("micros"))
    while rows := remaining.orderBy("micros").take(batch_size):
        yield [from_micros(row.micros) for row in rows]
        if len(rows) < batch_size:
            break
        remaining = unlogged.where(F.col("micros") > rows[-1].micros)


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return one row per `source` and `run_at`, with `is_ok` true if any log entry is `ok`."""
    by_run = log.groupBy("source", F.col("last_synced_at").alias("run_at"))
    return by_run.agg(F.expr("bool_or(status = 'ok') AS is_ok"))
