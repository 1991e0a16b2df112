"""Many-to-many bridge tables that link deals to contacts and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.operators.lookups import add_lookup_columns, filter_matched
from funnelhouse.sources import tables
from funnelhouse.sources.tables import Store


def build_deal_contact_bridge(deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Explode `contact_ids` into one row per (`deal_id`, `contact_id`), dropping unknown contacts.

    Each deal has one row, so duplicates only occur within an array and are removed without a shuffle.
    """
    pairs = deals.selectExpr("*", "explode(array_distinct(contact_ids)) AS contact_id")
    matched_pairs = filter_matched(pairs.drop("contact_ids"), "contact_id", contacts)
    return matched_pairs.withColumnRenamed("id", "deal_id")


def with_bridge_count(
    deals: DataFrame, bridge: DataFrame, count_column: str
) -> DataFrame:
    """Add each deal's row count in the bridge table as `count_column`."""
    counts = bridge.groupBy(F.col("deal_id").alias("id")).count()
    return add_lookup_columns(deals, "id", counts, **{count_column: "count"}).fillna(
        0, [count_column]
    )


def deals_with_pair_counts(store: Store) -> DataFrame:
    """Return the fact table with each deal's `contact_count` and `product_count`."""
    deals = store.read(tables.DEALS)
    deals = with_bridge_count(deals, store.read(tables.DEAL_CONTACTS), "contact_count")
    return with_bridge_count(deals, store.read(tables.DEAL_PRODUCTS), "product_count")
