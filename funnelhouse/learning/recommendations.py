"""Recommend products to organizations based on the deals of similar organizations.

Label propagation over the organization-product graph clusters organizations into *segments* that
buy from the same family of products. A product's score for an organization is the number of
organizations in that segment with a deal for it, plus a small global popularity prior. No step
requires a per-organization product self-join or an organization-product cross join.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.operators.ordered import OrderedGroups, count_before
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder

TRAIN_BEFORE = datetime(2024, 11, 1, tzinfo=UTC)

# Weight of the global popularity prior, as a pseudocount of organizations per segment.
_PRIOR_ORGANIZATIONS = 10


def _count_interactions(deals: DataFrame, deal_products: DataFrame) -> DataFrame:
    """Count the deals for each (organization, product) pair."""
    org_deals = deals.where("organization_id IS NOT NULL").withColumnRenamed(
        "id", "deal_id"
    )
    grouped = deal_products.join(org_deals, "deal_id").groupBy(
        "organization_id", "product_id"
    )
    return grouped.agg(F.count("*").alias("deal_count"))


def _compute_popularity(interactions: DataFrame) -> DataFrame:
    """Return the fraction of organizations with each product `id`, smoothed to stay below 1."""
    organization_count = interactions.agg(F.countDistinct("organization_id")).scalar()
    counts = interactions.groupBy(F.col("product_id").alias("id")).count()
    return counts.select(
        "id", (F.col("count") / (organization_count + 1)).alias("popularity")
    )


def _weighted_majority_vote(
    votes: DataFrame, id_col: str, weight_expr: str
) -> DataFrame:
    """Return the `segment` with the highest total weight for each `id`."""
    by_segment = votes.groupBy(F.col(id_col).alias("id"), "segment")
    totals = by_segment.agg(F.expr(f"sum({weight_expr}) AS tally"))
    return totals.groupBy("id").agg(
        F.expr("max(struct(tally, segment)).segment AS segment")
    )


def _assign_segments(
    interactions: DataFrame, num_iterations: int, scratch: Scratch
) -> DataFrame:
    """Assign organizations to segments by label propagation, seeded with one label per product."""
    # IDF weighting: rare products are more informative. Integer weights keep sums deterministic.
    idf_weight = "deal_count * ceil(-1000 * ln(popularity))"
    votes = interactions.withColumn("segment", F.col("product_id"))
    segments = scratch.store(
        _weighted_majority_vote(votes, "organization_id", idf_weight)
    )
    for _ in range(num_iterations):
        votes = add_lookup_columns(
            interactions, "organization_id", segments, segment="segment"
        )
        product_segments = scratch.store(
            _weighted_majority_vote(votes, "product_id", "1")
        )
        votes = add_lookup_columns(
            interactions, "product_id", product_segments, segment="segment"
        )
        segments = scratch.store(
            _weighted_majority_vote(votes, "organization_id", idf_weight)
        )
    return segments


def _rank_products_by_segment(
    interactions: DataFrame, popularity: DataFrame, scratch: Scratch
) -> DataFrame:
    """Rank products within each segment. The null segment holds the global ranking."""
    prior = f"{_PRIOR_ORGANIZATIONS} * popularity"
    segment_scores = interactions.groupBy("segment", "product_id").agg(
        F.expr(f"count(*) + max({prior}) AS score")
    )
    global_scores = popularity.selectExpr("id AS product_id", f"{prior} AS score")
    scores = segment_scores.unionByName(global_scores, allowMissingColumns=True)
    with_sort_key = scores.withColumn("best_first", -F.col("score"))
    ordered = OrderedGroups.of(
        with_sort_key, ["segment"], ["best_first", "product_id"], scratch
    )
    ranked = ordered.with_running(rank=count_before()).rows
    return ranked.selectExpr("struct(segment, rank) AS id", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    top_k: int = 5,
    num_iterations: int = 1,
) -> DataFrame:
    """Return the top-k new products for each organization, using deals before `train_before`."""
    inputs = InputFolder(spark, data_dir)
    scratch = Scratch(spark)
    deals = inputs.read(tables.DEALS).where(F.col("created_at") < train_before)
    deal_counts = _count_interactions(deals, inputs.read(tables.DEAL_PRODUCTS))
    by_organization = OrderedGroups.of(
        deal_counts, ["organization_id"], ["product_id"], scratch
    )
    interactions = by_organization.rows
    popularity = scratch.store(_compute_popularity(interactions))
    weighted = add_lookup_columns(
        interactions, "product_id", popularity, popularity="popularity"
    )
    segments = _assign_segments(weighted, num_iterations, scratch)
    segmented = add_lookup_columns(
        weighted, "organization_id", segments, segment="segment"
    )
    rankings = _rank_products_by_segment(segmented, popularity, scratch)

    # For an organization with n products, the best new ones are in the first n + top_k of a
    # ranking. Each interaction looks up one of those ranks, avoiding skew on large organizations.
    numbered = by_organization.with_running(n=count_before()).rows
    lookup_keys = (
        add_lookup_columns(numbered, "organization_id", segments, own="segment")
        .selectExpr("organization_id", "n", "explode(array(own, NULL)) AS segment")
        .withColumn("last_rank", F.col("n") + top_k)
        .withColumn(
            "rank", F.expr("explode(sequence(if(n = 0, 0, last_rank), last_rank))")
        )
        .selectExpr("organization_id", "struct(segment, rank) AS slot")
    )
    candidates = (
        lookup_keys.join(rankings, F.expr("slot = id"))
        .groupBy("organization_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["organization_id", "product_id"], "left_anti")
    )
    window = Window.partitionBy("organization_id").orderBy(
        F.desc("score"), "product_id"
    )
    top_products = candidates.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= top_k
    )
    return top_products.select("organization_id", "place", "product_id", "score")
