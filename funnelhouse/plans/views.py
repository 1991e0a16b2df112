"""Refresh materialized views. Readers see the previous version until the new one is complete."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import dimensions
from funnelhouse.crm.bridges import with_bridge_count
from funnelhouse.functions.measures import amount_with_status, count_with_status
from funnelhouse.operators.lookups import add_lookup_columns, filter_matched
from funnelhouse.plans import steps
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import open_warehouse
from funnelhouse.sources.warehouse import Warehouse


class TypedTables:
    """Provides access to a warehouse's typed tables by name, e.g. `typed["deals"]`.

    A dimension that has not been written yet is normalized from its raw table.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def __getitem__(self, name: str) -> DataFrame:
        table = {table.name: table for table in tables.TYPED_TABLES}[name]
        for dimension in dimensions.ALL_DIMENSIONS:
            if dimension.typed == table and not self._warehouse.is_written(table):
                return dimension.normalize(self._warehouse).select(table.columns)
        return self._warehouse.read(table)

    def sql(self, query: str) -> DataFrame:
        """Run SQL that references typed tables in braces, e.g. `SELECT ... FROM {deals}`."""
        table_names = [
            table.name for table in tables.TYPED_TABLES if f"{{{table.name}}}" in query
        ]
        return self._warehouse.spark.sql(
            query, **{name: self[name] for name in table_names}
        )


ViewDefinition = str | Callable[[TypedTables], DataFrame]


def owner_stage_metrics(typed: TypedTables) -> DataFrame:
    """Example view: aggregate deals, amounts and product lines by funnel, stage and owner."""
    deal_products = filter_matched(
        typed["deal_products"], "product_id", typed["products"]
    )
    totals = (
        with_bridge_count(typed["deals"], deal_products, "product_count")
        .groupBy("pipeline_id", "stage_id", "owner_id")
        .agg(
            F.count("*").alias("deal_count"),
            count_with_status("won"),
            amount_with_status("won"),
            amount_with_status("ongoing"),
            F.sum("product_count").alias("product_line_count"),
        )
    )
    totals = add_lookup_columns(
        totals, "pipeline_id", typed["pipelines"], pipeline_name="name"
    )
    totals = add_lookup_columns(
        totals,
        "stage_id",
        typed["pipeline_stages"],
        stage_name="name",
        stage_position="position",
    )
    owners = typed["users"]
    return add_lookup_columns(
        totals, "owner_id", owners, owner_name="name", owner_is_active="is_active"
    )


def refresh_view(
    warehouse: Warehouse, name: str, definition: ViewDefinition
) -> DataFrame:
    """Materialize a view over the typed tables and publish it as `name` for SQL queries."""
    if not name.isidentifier():
        raise ValueError(f"a view's name must be an identifier, not {name!r}")
    if name.lower() in {table.name for table in tables.CORE_TABLES}:
        raise ValueError(f"{name} is one of the warehouse's own tables")
    typed = TypedTables(warehouse)
    view_df = (
        typed.sql(definition) if isinstance(definition, str) else definition(typed)
    )
    warehouse.publish(name, view_df)
    return warehouse.read_published(name)


def refresh_custom_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str = "owner_stage_metrics",
    definition: ViewDefinition = owner_stage_metrics,
) -> DataFrame:
    """Refresh a custom view, defined by SQL or by a function of the typed tables."""
    return refresh_view(
        open_warehouse(spark, warehouse_dir, seed_dir=data_dir), name, definition
    )


def refresh_deal_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the `deal_metrics` view of counts and amounts by funnel stage, status and month."""
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    steps.refresh_metrics(warehouse)
    return warehouse.read(tables.DEAL_METRICS)
