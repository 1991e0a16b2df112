"""Models that predict a deal's win probability and amount.

Deals are split by first-seen time, so that `test` measures out-of-time performance. Both models
are regularized, shrinking effects supported by few deals toward zero, and both handle missing
and unseen feature values.
"""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import deal_fields
from funnelhouse.functions.fields import text
from funnelhouse.operators.lookups import add_lookup_columns
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.export import current_versions, export_rows
from funnelhouse.sources.inputs import InputFolder

TRAIN_BEFORE = datetime(2025, 1, 1, tzinfo=UTC)

# Regularization strength: shrink each effect as if this many extra deals had shown no effect.
_SHRINKAGE = 2.0


def _distinct_ids(array: str) -> str:
    return f"array_distinct(array_compact(coalesce({array}, array())))"


def _size_bucket(array: str) -> str:
    """Use two buckets per doubling in size, to separate small sizes and pool rare large ones."""
    return f"round(2 * log2(1 + size({array})))"


def _assign_split(
    target_col: str, unlabeled_split: str, train_before: datetime
) -> Column:
    return (
        F.when(F.isnull(target_col), unlabeled_split)
        .when(F.col("first_seen_at") < train_before, "train")
        .otherwise("test")
    )


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    trait_buckets: int = 1 << 12,
) -> DataFrame:
    """Predict each deal's win probability from the features of its first version.

    Fits a logistic regression on funnel, source, rating and contact count, using the won and lost
    deals first seen before `train_before`. With no training data, every probability is 0.5.
    Feature values are hashed into `trait_buckets` buckets. Keep this well above the number of
    funnels and sources, since values that collide share a weight.
    """
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    versions = export_rows(
        export,
        status=deal_fields.STATUS,
        funnel=deal_fields.FUNNEL,
        source=deal_fields.SOURCE,
        rating=text("rating"),
        contacts=deal_fields.CONTACTS,
    ).withColumn("contacts", F.expr(_size_bucket(_distinct_ids("contacts"))))
    feature_cols = ("funnel", "source", "rating", "contacts")
    feature_tokens = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in feature_cols)
    )
    deals = Scratch(spark).store(
        versions.groupBy("deal_id")
        .agg(
            F.min_by(feature_tokens, "seq").alias("traits"),
            F.min_by("received_at", "seq").alias("first_seen_at"),
            F.expr(
                "max_by(CASE status WHEN 'won' THEN 1 WHEN 'lost' THEN 0 END, seq) AS label"
            ),
        )
        .withColumn("split", _assign_split("label", "open", train_before))
    )
    hashing_tf = HashingTF(
        numFeatures=trait_buckets, inputCol="traits", outputCol="features"
    )
    deals = hashing_tf.transform(deals)

    train = deals.where("split = 'train'")
    win_probability = F.lit(0.5)
    if train_count := train.count():
        estimator = LogisticRegression(
            family="binomial",
            regParam=_SHRINKAGE / train_count,
            standardization=False,
            tol=1e-3,
        )
        deals = estimator.fit(train).transform(deals)
        win_probability = vector_to_array(F.col("probability"))[1]
    return deals.select(
        "deal_id", "split", "label", win_probability.alias("win_probability")
    )


def _with_residual_effect(
    df: DataFrame, feature_col: str, scratch: Scratch
) -> DataFrame:
    """Add `effect`: the smoothed mean residual of training rows with the same feature value."""
    mean_residual = F.sum(F.col("log_amount") - F.col("estimate")) / (
        F.count("*") + _SHRINKAGE
    )
    by_feature = df.where("split = 'train'").groupBy(F.col(feature_col).alias("id"))
    effects = scratch.store(by_feature.agg(mean_residual.alias("effect")))
    return add_lookup_columns(df, feature_col, effects, effect="effect").fillna(
        0.0, ["effect"]
    )


def deal_amount_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each deal's amount, so that missing or invalid amounts can be imputed in totals.

    The log amount is the global mean, plus an effect for the funnel and product count, plus the
    mean effect of the deal's products. Each term is a single aggregation over the residuals of the
    previous terms, so the model scales to any number of products. It is trained on priced deals
    first seen before `train_before`. With no training data, every prediction is 1.
    """
    export = InputFolder(spark, data_dir).read(tables.DEAL_EXPORT)
    scratch = Scratch(spark)
    current = current_versions(
        export,
        amount=deal_fields.AMOUNT,
        funnel=deal_fields.FUNNEL,
        products=deal_fields.PRODUCTS,
    )
    first_seen = export.groupBy("deal_id").agg(
        F.min("received_at").alias("first_seen_at")
    )
    deals = scratch.store(
        current.join(first_seen, "deal_id")
        .withColumn("amount", F.expr("if(amount > 0, amount, NULL)"))
        .withColumn("products", F.expr(_distinct_ids("products")))
        .withColumn(
            "kind", F.expr(f"struct(funnel, {_size_bucket('products')} AS size)")
        )
        .withColumn("log_amount", F.log("amount"))
        .withColumn("split", _assign_split("amount", "missing", train_before))
    )
    global_mean = (
        deals.where("split = 'train'").agg(F.avg("log_amount")).first()[0] or 0.0
    )
    with_kind_effect = _with_residual_effect(
        deals.withColumn("estimate", F.lit(global_mean)), "kind", scratch
    )
    per_product = (
        with_kind_effect.withColumn("estimate", F.col("estimate") + F.col("effect"))
        .withColumn("product", F.explode_outer("products"))
        .drop("effect")
    )
    return (
        _with_residual_effect(per_product, "product", scratch)
        .groupBy("deal_id", "split", "amount")
        .agg(F.expr("exp(avg(estimate + effect)) AS predicted_amount"))
    )
