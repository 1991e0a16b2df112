"""Compute exact item co-occurrence counts without generating every pair in a large basket.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). An item's *top* basket is its largest.
If two items share two baskets, the smaller one is not the top basket of either. Candidate pairs are
therefore generated only from each item's other baskets, and the two top baskets are checked
afterwards. The largest basket overall is the top basket of all its items and generates no pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.scratch import Scratch

ITEMS_PER_BLOCK = 500


def _count_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("id")).count()


def _count_pairs(
    basket_items: DataFrame, items_per_block: int, scratch: Scratch
) -> DataFrame:
    """Count baskets per item pair, splitting baskets into blocks with a join key per block pair."""
    sizes = scratch.store(_count_by(basket_items, "basket"))
    blocked = add_lookup_columns(
        basket_items, "basket", sizes, size="count"
    ).selectExpr(
        "basket",
        "item",
        f"(size - 1) div {items_per_block:d} AS last_block",
        f"pmod(xxhash64(item), (size - 1) div {items_per_block:d} + 1) AS block",
    )
    left = blocked.selectExpr(
        "basket",
        "item AS x",
        "block AS low",
        "explode(sequence(block, last_block)) AS high",
    )
    right = blocked.selectExpr(
        "basket", "item AS y", "explode(sequence(0L, block)) AS low", "block AS high"
    )
    # Force a sort-merge join: a broadcast would build all pairs of a basket in the task reading it.
    joined = left.join(right.hint("merge"), ["basket", "low", "high"]).where(
        "low < high OR x < y"
    )
    pair = F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    return joined.groupBy(*pair).agg(F.count("*").alias("shared"))


def _add_top_basket_counts(
    pairs: DataFrame, basket_items: DataFrame, top_col: str, item_col: str
) -> DataFrame:
    """Increment `shared` where one item's top basket also contains the other item."""
    join_condition = F.expr(f"basket = {top_col} AND item = {item_col}")
    joined = pairs.join(basket_items.select("basket", "item"), join_condition, "left")
    shared = F.expr("shared + int(item IS NOT NULL)")
    return joined.withColumn("shared", shared).select(pairs.columns)


def frequent_pairs(
    basket_items: DataFrame,
    min_shared: int,
    scratch: Scratch,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return item pairs `a` < `b` that share at least `min_shared` baskets (must be 2 or more).

    `basket_items` has columns `basket` and `item`. The result has the co-occurrence count as
    `shared`, and each item's basket count as `baskets_a` and `baskets_b`.
    """
    if min_shared < 2:
        raise ValueError("min_shared below 2 would ask for every pair of every basket")
    basket_items = scratch.store(basket_items.distinct())
    with_sizes = add_lookup_columns(
        basket_items,
        "basket",
        scratch.store(_count_by(basket_items, "basket")),
        size="count",
    )
    items = scratch.store(
        with_sizes.groupBy(F.col("item").alias("id")).agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).basket.alias("top"),
        )
    )
    prefix_items = add_lookup_columns(basket_items, "item", items, top="top").where(
        "basket != top"
    )

    pairs = _count_pairs(prefix_items, items_per_block, scratch).where(
        F.col("shared") + 2 >= min_shared
    )
    pairs = add_lookup_columns(pairs, "a", items, top_a="top", baskets_a="baskets")
    pairs = add_lookup_columns(pairs, "b", items, top_b="top", baskets_b="baskets")
    pairs = pairs.withColumn("top_b", F.nullif("top_b", "top_a"))
    pairs = _add_top_basket_counts(
        _add_top_basket_counts(pairs, basket_items, "top_a", "b"),
        basket_items,
        "top_b",
        "a",
    )
    return pairs.where(F.col("shared") >= min_shared).drop("top_a", "top_b")
