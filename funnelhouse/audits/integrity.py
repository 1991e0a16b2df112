"""Referential integrity checks, since Parquet cannot enforce foreign key constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references and violations per foreign key of the fact and product bridge tables.

    `placement` is the composite (funnel, stage) key. It is violated when a stage changes funnel.
    """
    inputs = InputFolder(spark, data_dir)
    funnel_stage_key = F.expr("to_json(array(pipeline_id, stage_id))")
    deals = inputs.read(tables.DEALS).withColumn("placement", funnel_stage_key)
    stages = dimensions.STAGES.members(inputs)
    deal_fk_targets = {
        "pipeline_id": dimensions.FUNNELS.members(inputs),
        "stage_id": stages,
        "placement": stages.withColumnRenamed("id", "stage_id").select(
            funnel_stage_key.alias("id")
        ),
        **{
            key: dimension.members(inputs)
            for key, dimension in dimensions.DIMENSIONS_BY_OPTIONAL_KEY.items()
        },
    }
    bridge_fk_targets = {
        "deal_id": deals,
        "product_id": dimensions.PRODUCTS.members(inputs),
    }

    reference_counts = (
        deals.unpivot([], list(deal_fk_targets), "key_name", "id")
        .union(
            inputs.read(tables.DEAL_PRODUCTS).unpivot(
                [], list(bridge_fk_targets), "key_name", "id"
            )
        )
        .where("id IS NOT NULL")
        .groupBy("key_name", "id")
        .count()
    )
    target_ids = (
        df.selectExpr(f"'{key}' AS key_name", "id", "true AS is_known")
        for key, df in (deal_fk_targets | bridge_fk_targets).items()
    )
    return (
        reference_counts.join(
            reduce(DataFrame.union, target_ids), ["key_name", "id"], "left"
        )
        .groupBy("key_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(is_known, 0, count)) AS broken_count"),
            F.expr("min(id) FILTER (WHERE is_known IS NULL) AS first_broken_id"),
        )
    )
