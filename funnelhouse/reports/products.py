"""Reports built on the deal-product bridge table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.crm.bridges import with_bridge_count
from funnelhouse.functions.measures import amount_with_status, count_with_status
from funnelhouse.operators.co_occurrence import frequent_pairs
from funnelhouse.operators.lookups import filter_matched
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deals and won revenue by product, including unsold products.

    `won_amount` attributes a deal's full amount to each of its products. `allocated_amount` splits
    the amount evenly among them, so it is additive across products.
    """
    inputs = InputFolder(spark, data_dir)
    product_dim = dimensions.PRODUCTS
    bridge = inputs.read(tables.DEAL_PRODUCTS).distinct()
    deal_products = filter_matched(bridge, "product_id", product_dim.members(inputs))
    deals = with_bridge_count(inputs.read(tables.DEALS), deal_products, "products")
    deals = Scratch(spark).store(
        deals.selectExpr("id AS deal_id", "status", "amount", "products")
    )
    totals = (
        deal_products.join(deals, "deal_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("deal_count"),
            count_with_status("won"),
            amount_with_status("won"),
            F.expr(
                "sum(if(status = 'won', double(amount) / products, 0)) AS allocated_amount"
            ),
        )
    )
    names = product_dim.names(inputs).toDF("product_id", "product_name")
    measures = (f"coalesce({column}, 0) AS {column}" for column in totals.columns[1:])
    return names.join(totals, "product_id", "left").selectExpr(
        *names.columns, *measures
    )


def product_pairs(
    spark: SparkSession, data_dir: str, min_shared_deals: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in deals. A `lift` of 1 indicates independence."""
    bridge = InputFolder(spark, data_dir).read(tables.DEAL_PRODUCTS)
    basket_items = bridge.selectExpr("deal_id AS basket", "product_id AS item")
    pairs = frequent_pairs(basket_items, min_shared_deals, Scratch(spark))
    total_deal_count = bridge.agg(F.countDistinct("deal_id")).scalar()
    return pairs.withColumn("all_deals", total_deal_count).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS shared_deals",
        "baskets_a AS deals_a",
        "baskets_b AS deals_b",
        "double(shared) * all_deals / (double(baskets_a) * baskets_b) AS lift",
    )
