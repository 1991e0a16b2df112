"""Deduplication and upserts by key. Keys may be null and are compared with null-safe equality."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import flag_matched
from funnelhouse.scratch import Scratch


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` value for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), order_col).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    keys = other.selectExpr(*(f"`{name}` AS `other_{name}`" for name in key_cols))
    join_condition = reduce(
        and_, (F.expr(f"`{name}` <=> `other_{name}`") for name in key_cols)
    )
    return df.join(keys, join_condition, how)


def filter_new_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `target`."""
    return _filter_by_keys(batch, target, key_cols, "left_anti")


def filter_affected_rows(
    batch: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return `target` rows whose key is in `batch`. A small batch avoids shuffling `target`."""
    return _filter_by_keys(
        target, batch.select(*key_cols).distinct(), key_cols, "left_semi"
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert `batch` into `target`, inserting new keys and replacing rows with matching keys.

    Rows are replaced in full, including nulls. `batch` must have one row per key. It is evaluated
    twice, unless `keys` provides a cheaper source of the same keys.
    """
    unchanged = filter_new_rows(batch if keys is None else keys, target, key_cols)
    return unchanged.unionByName(batch.select(target.columns))


def upsert_predicted(
    target: DataFrame, batch: DataFrame, is_expected: Column, scratch: Scratch
) -> DataFrame:
    """Upsert by `id` a batch that is too large to broadcast, without shuffling wide target rows.

    `is_expected` predicts which target rows the batch replaces. An id-only join finds the
    mispredictions, and only those ids are joined to the target. The result is the same for any
    prediction, but an accurate one leaves few enough ids to broadcast. Ids must not be null.
    """
    predicted = target.withColumn("is_expected", is_expected.eqNullSafe(True))
    checked = flag_matched(
        predicted.select("id", "is_expected"), "id", batch, "is_replaced"
    )
    mispredicted_ids = scratch.store(
        checked.where("is_expected != is_replaced").select("id")
    )
    flagged = flag_matched(predicted, "id", mispredicted_ids, "is_surprise")
    unchanged = flagged.where("is_expected = is_surprise").select(target.columns)
    return unchanged.unionByName(batch.select(target.columns))


def upsert_latest(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Upsert the latest update for each key, by `order_col`, in a single shuffle.

    Best when the updates cover most of `target`, which would have to be shuffled anyway.
    """
    combined = target.unionByName(
        updates.select(*target.columns, order_col), allowMissingColumns=True
    )
    # Wrap in a struct so that a target row's null is not ignored and sorts before every update.
    sortable = combined.withColumn(order_col, F.struct(order_col))
    return latest_per_key(sortable, key_cols, order_col).select(target.columns)


def filter_newer_rows(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return `batch` rows that are new, or newer by `order_col` than the matching target row."""
    existing = filter_affected_rows(batch, target, key_cols).select(
        *key_cols, F.col(order_col).alias("stored_order")
    )
    is_newer = f"stored_order IS NULL OR `{order_col}` > stored_order"
    return (
        batch.join(existing, list(key_cols), "left")
        .where(is_newer)
        .select(batch.columns)
    )
