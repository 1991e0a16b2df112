"""Row-level column expressions for text and arrays."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same `doc_id` by content hash."""
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("content"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def total(values: Column, zero: int | float = 0) -> Column:
    initial_value = F.lit(zero).cast("long" if isinstance(zero, int) else "double")
    return F.aggregate(values, initial_value, lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    Appending to an array copies it, so this uses log n stride-doubling passes (Hillis-Steele).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)
