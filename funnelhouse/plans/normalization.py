"""Build typed tables from the stored raw tables without ingesting new data."""

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.crm import deal_fields, dimensions
from funnelhouse.crm.arrivals import promote_deal_columns
from funnelhouse.crm.deals import validate_deals
from funnelhouse.crm.dimensions import Dimension
from funnelhouse.operators.lookups import flag_matched
from funnelhouse.plans import steps
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import open_warehouse


def normalize_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse and validate all raw deals, upsert them into the fact table, and return that table.

    Existing rows for rejected deals are left unchanged. An unparseable timestamp or amount in an
    admitted deal fails the job without modifying the fact table.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    with Scratch(spark) as scratch:
        steps.update_fact(warehouse, steps.validate_raw_deals(warehouse, scratch))
    return warehouse.read(tables.DEALS)


def normalize_deal_contacts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the deal-contact bridge from raw deals already in or eligible for the fact table."""
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    raw_deals = warehouse.read(tables.RAW_DEALS).select("id", "payload")
    validated = validate_deals(raw_deals, warehouse, contact_ids=deal_fields.CONTACTS)
    deals = flag_matched(validated, "id", warehouse.read(tables.DEALS), "is_stored")
    steps.rebuild_contact_bridge(warehouse, deals.where("is_admitted OR is_stored"))
    return warehouse.read(tables.DEAL_CONTACTS)


def promote_deal_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute the promoted columns of all raw deals after payloads have been repaired in place.

    Returns the raw deals without their payloads.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    warehouse.replace(
        tables.RAW_DEALS, promote_deal_columns(warehouse.read(tables.RAW_DEALS))
    )
    return warehouse.read(tables.RAW_DEALS).drop("payload")


def _rebuild_typed_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, dimension: Dimension
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    steps.rebuild_typed_dimension(warehouse, dimension)
    return warehouse.read(dimension.typed)


def normalize_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed users table from the raw table, e.g. after fixing an invalid flag."""
    return _rebuild_typed_dimension(spark, data_dir, warehouse_dir, dimensions.USERS)


def normalize_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed products table from the raw table."""
    return _rebuild_typed_dimension(spark, data_dir, warehouse_dir, dimensions.PRODUCTS)


def normalize_organizations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed organizations table from the raw table."""
    return _rebuild_typed_dimension(
        spark, data_dir, warehouse_dir, dimensions.ORGANIZATIONS
    )


def normalize_contacts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed contacts table from the raw table."""
    return _rebuild_typed_dimension(spark, data_dir, warehouse_dir, dimensions.CONTACTS)
