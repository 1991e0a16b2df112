"""Date, time and amount expressions shared by reports. Columns are passed by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def month_of(timestamp_col: str) -> Column:
    """Return the UTC month of a timestamp, as yyyy-MM."""
    return F.date_format(timestamp_col, "yyyy-MM")


def micros_between(start: str, end: str) -> Column:
    """Return the exact duration from `start` to `end`, in microseconds."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return F.expr(
        f"({micros} - pmod({micros}, {MICROS_PER_SECOND})) div {MICROS_PER_SECOND}"
    )


def count_with_status(status: str) -> Column:
    """Count the deals with exactly this status, as `<status>_count`."""
    return F.count_if(F.col("status") == status).alias(f"{status}_count")


def amount_with_status(status: str) -> Column:
    """Sum the exact amounts of deals with this status, as `<status>_amount`. Defaults to 0."""
    amounts = F.when(F.col("status") == status, F.col("amount"))
    return F.coalesce(F.sum(amounts), F.lit(0)).alias(f"{status}_amount")
