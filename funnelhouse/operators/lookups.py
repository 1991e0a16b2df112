"""Joins against a lookup table that has one row per `id`.

No join hints are used. Spark broadcasts the lookup table if its measured size allows. Otherwise
both sides are shuffled, and since the table is always a plain right side, adaptive query execution
can split a partition skewed by a hot key or by nulls across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _join_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, how: str, *select_exprs: str
) -> DataFrame:
    right = lookup_df.selectExpr("id AS looked_up_id", *select_exprs)
    return df.join(right, F.expr(f"`{column}` = looked_up_id"), how).drop(
        "looked_up_id"
    )


def filter_matched(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose `column` matches an id in the lookup table."""
    return _join_lookup(df, column, lookup_df, "left_semi")


def filter_unmatched(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose `column` is null or has no match in the lookup table."""
    return _join_lookup(df, column, lookup_df, "left_anti")


def add_lookup_columns(
    df: DataFrame, column: str, lookup_df: DataFrame, **aliases: str
) -> DataFrame:
    """Add lookup columns, given as `new_name="column"`. Unmatched rows get nulls."""
    select_exprs = (f"`{old}` AS `{new}`" for new, old in aliases.items())
    return _join_lookup(df, column, lookup_df, "left", *select_exprs)


def flag_matched(
    df: DataFrame, column: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether `column` matches an id in the lookup table."""
    return add_lookup_columns(df, column, lookup_df, **{flag_col: "id"}).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def nullify_unmatched(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Set `column` to null where it has no match in the lookup table, keeping every row."""
    joined = add_lookup_columns(df, column, lookup_df, known_id="id")
    return joined.withColumn(column, F.col("known_id")).drop("known_id")
