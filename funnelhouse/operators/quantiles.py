"""Approximate quantiles of a decimal column, returned as actual values from that column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.scratch import Scratch


def decimal_quantiles(
    df: DataFrame,
    group_cols: list[str],
    column: str,
    quantiles: dict[str, float],
    accuracy: int,
) -> DataFrame:
    """Return each group's `row_count` and quantile columns, with rank error up to `1 / accuracy`.

    Spark's sketch uses doubles, so its estimate of a high-precision decimal may not be in the data.
    A second pass finds the decimals that round to each estimate and selects one by exact rank.
    """
    values = df.select(F.struct(*group_cols).alias("id"), F.col(column).alias("value"))
    sketch = F.percentile_approx(
        F.col("value").cast("double"), list(quantiles.values()), accuracy
    )
    estimates = values.groupBy("id").agg(
        F.count("*").alias("row_count"), sketch.alias("estimates")
    )
    estimates = Scratch(df.sparkSession).store(estimates)

    # Count all values below an estimate in a single null bucket.
    value_counts = (
        add_lookup_columns(
            values, "id", estimates, row_count="row_count", estimates="estimates"
        )
        .select(
            "id",
            "row_count",
            "value",
            F.posexplode("estimates").alias("which", "estimate"),
        )
        .where("double(value) <= estimate")
        .withColumn("value", F.expr("if(double(value) = estimate, value, NULL)"))
        .groupBy("id", "row_count", "which", "value")
        .count()
    )
    rank = F.sum("count").over(Window.partitionBy("id", "which").orderBy("value"))

    def quantile_sql(index: int, quantile: float) -> str:
        rank_condition = f"which = {index} AND rank >= {quantile} * row_count"
        return (
            f"coalesce(min(value) FILTER (WHERE {rank_condition}), "
            f"max(value) FILTER (WHERE which = {index}))"
        )

    quantile_cols = [
        F.expr(quantile_sql(i, q)).alias(name)
        for i, (name, q) in enumerate(quantiles.items())
    ]
    ranked = value_counts.withColumn("rank", rank)
    return (
        ranked.groupBy("id", "row_count")
        .agg(*quantile_cols)
        .select("id.*", "row_count", *quantiles)
    )
