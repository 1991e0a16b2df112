"""Select the deals a run fetches: recently closed and updated won deals, and all ongoing ones."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields

# The lookback window for won deals, and how far before the watermark each fetch starts.
WON_LOOKBACK = timedelta(days=366)
WATERMARK_OVERLAP = timedelta(hours=1)

# The default run time for reports and dry runs, fixed so that their results are reproducible.
# It is never written to a persistent warehouse; see `resolve_run_at`.
DEFAULT_RUN_AT = datetime(2025, 7, 1, tzinfo=UTC)

# The fields that the `SelectionBounds` predicates require as columns.
FIELDS = {
    "status": deal_fields.STATUS,
    "closed_at": deal_fields.CLOSED_AT,
    "updated_at": deal_fields.UPDATED_AT,
}


def resolve_run_at(run_at: datetime | None, warehouse_dir: str | None) -> datetime:
    """Return a write job's run time, defaulting to now, or to `DEFAULT_RUN_AT` for a dry run."""
    return run_at or (DEFAULT_RUN_AT if warehouse_dir is None else datetime.now(UTC))


def _whole_seconds_before(timestamp: Column, duration: timedelta) -> Column:
    """Subtract `duration` and truncate to seconds, the precision the CRM accepts for bounds."""
    return F.date_trunc("second", timestamp - F.lit(duration))


def fetch_since(watermark: Column, overlap: timedelta = WATERMARK_OVERLAP) -> Column:
    """Return the `updated_at` lower bound for won deals after a successful run at `watermark`."""
    return _whole_seconds_before(watermark, overlap)


@dataclass(frozen=True)
class SelectionBounds:
    """Time bounds for the run at `run_at`. A missing watermark means an initial load."""

    run_at: datetime
    watermark: datetime | None = None

    def closed_since(self) -> Column:
        return _whole_seconds_before(F.lit(self.run_at), WON_LOOKBACK)

    def updated_since(self) -> Column:
        return fetch_since(F.lit(self.watermark).cast("timestamp"))

    def takes_won(self) -> Column:
        """Match won deals closed in the lookback window and, if incremental, recently updated."""
        in_window = (F.col("status") == "won") & (
            F.col("closed_at") >= self.closed_since()
        )
        if self.watermark is None:
            return in_window
        return in_window & (F.col("updated_at") >= self.updated_since())

    def takes(self) -> Column:
        """Match the won deals from `takes_won`, plus all ongoing deals regardless of date."""
        return self.takes_won() | (F.col("status") == "ongoing")
