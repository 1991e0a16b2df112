"""Audits of raw deal normalization, including the rows and keys it silently drops."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import arrivals, deal_fields, dimensions
from funnelhouse.crm.deals import resolve_optional_keys, validate_deals
from funnelhouse.functions.fields import read_fields
from funnelhouse.operators import merge
from funnelhouse.operators.lookups import (
    add_lookup_columns,
    flag_matched,
    filter_matched,
)
from funnelhouse.plans.steps import validate_parsed_rows, validate_raw_deals
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.pages import PageScan
from funnelhouse.sources.tables import Store, Table

REJECTED_DEALS = Table(
    "rejected_deals",
    "id string, reason string, pipeline_id string, stage_id string, has_stored_row boolean, "
    "payload string",
)


def _read_raw_payloads(store: Store) -> DataFrame:
    return store.read(tables.RAW_DEALS).select("id", "payload")


def _read_dimension_ids(
    store: Store, dimensions_by_kind: dict[str, dimensions.Dimension]
) -> DataFrame:
    """Union several dimensions into (`kind`, `id`) rows so that a single join covers them all."""
    member_dfs = (
        dimension.members(store).selectExpr(f"'{kind}' AS kind", "id")
        for kind, dimension in dimensions_by_kind.items()
    )
    return reduce(DataFrame.unionByName, member_dfs)


def rejected_deals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the raw deals excluded from the fact table, with their payload and rejection reason.

    `has_stored_row` flags deals that still have a stale row in the fact table.
    """
    warehouse = open_warehouse(spark, warehouse_dir, seed_dir=data_dir)
    rejected = validate_deals(_read_raw_payloads(warehouse), warehouse).where(
        "NOT is_admitted"
    )
    flagged = flag_matched(
        rejected, "id", warehouse.read(tables.DEALS), "has_stored_row"
    )
    warehouse.replace(REJECTED_DEALS, flagged)
    return warehouse.read(REJECTED_DEALS).drop("payload")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids referenced by raw deals but missing from the dimensions, with deal counts per id."""
    inputs = InputFolder(spark, data_dir)
    dimensions_by_kind = {
        key.removesuffix("_id"): d
        for key, d in dimensions.DIMENSIONS_BY_OPTIONAL_KEY.items()
    }
    scalar_keys_sql = ", ".join(
        f"'{kind}', array({kind}_id)" for kind in dimensions_by_kind
    )
    referenced_ids = (
        read_fields(
            _read_raw_payloads(inputs),
            **deal_fields.OPTIONAL_KEYS,
            ids=deal_fields.CONTACTS,
        )
        .selectExpr(
            "id AS deal_id",
            f"explode(map({scalar_keys_sql}, 'contact', array_distinct(ids)))",
        )
        .selectExpr("deal_id", "key AS kind", "explode(value) AS id")
        .where("id != ''")
        .groupBy("kind", "id")
        .agg(F.count("*").alias("deal_count"), F.min("deal_id").alias("first_deal_id"))
    )
    dimension_ids = _read_dimension_ids(
        inputs, dimensions_by_kind | {"contact": dimensions.CONTACTS}
    )
    return referenced_ids.join(
        dimension_ids, ["kind", "id"], "left_anti"
    ).withColumnRenamed("id", "missing_id")


def promoted_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promoted keys of raw deals that differ from the payload values the fact table uses."""
    key_fields = {
        "pipeline_id": deal_fields.FUNNEL,
        "stage_id": deal_fields.STAGE,
        "owner_id": deal_fields.OWNER,
    }
    raw_deals = InputFolder(spark, data_dir).read(tables.RAW_DEALS)
    with_payload_keys = read_fields(
        raw_deals, **{f"payload_{name}": field for name, field in key_fields.items()}
    )
    stack_args_sql = ", ".join(
        f"'{name}', {name}, payload_{name}" for name in key_fields
    )
    unpivoted = with_payload_keys.selectExpr(
        "id",
        f"stack({len(key_fields)}, {stack_args_sql}) AS (key_name, promoted_value, payload_value)",
    )
    return unpivoted.where("promoted_value IS DISTINCT FROM payload_value")


def deal_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact rows the next normalization would insert or update, with changed columns.

    Like normalization itself, this fails if an accepted deal has an unparseable value.
    """
    inputs = InputFolder(spark, data_dir)
    accepted_deals = validate_raw_deals(inputs, Scratch(spark)).where("is_admitted")
    validate_parsed_rows(accepted_deals, tables.DEALS)

    old_columns = {f"old_{name}": name for name in tables.DEALS.columns}
    incoming_deals = resolve_optional_keys(accepted_deals, inputs)
    changed_columns_sql = ", ".join(
        f"if({name} <=> old_{name}, NULL, '{name}')"
        for name in sorted(tables.DEALS.columns)
    )
    changes = add_lookup_columns(
        incoming_deals, "id", inputs.read(tables.DEALS), **old_columns
    ).selectExpr(
        "id",
        "if(old_id IS NULL, 'insert', 'update') AS change",
        f"if(old_id IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
        "old_status",
        "status AS new_status",
        "old_amount",
        "amount AS new_amount",
    )
    return changes.where("changed_columns IS DISTINCT FROM ''")


def _valid_stages_after_load(store: Store, scan: PageScan) -> DataFrame:
    """Return the `id` and `pipeline_id` of the stages that are valid once the scan is loaded."""
    stored = store.read(tables.RAW_STAGES).select("id", "pipeline_id")
    stages = merge.upsert_latest(
        stored, arrivals.read_stage_records(scan), ["id"], "arrival"
    )
    listed_funnels = arrivals.read_listed_funnels(scan).selectExpr("scope AS id")
    funnels = dimensions.FUNNELS.members(store).select("id").unionByName(listed_funnels)
    return scan.scratch.store(filter_matched(stages, "pipeline_id", funnels))


def _find_late_arriving_members(store: Store, scan: PageScan) -> DataFrame:
    """Return landed ids missing from the stored dimensions, with the foreign key name as `kind`."""
    resource_to_key_sql = ", ".join(
        f"'{d.resource}', '{key}'"
        for key, d in dimensions.DIMENSIONS_BY_OPTIONAL_KEY.items()
    )
    landed_ids = (
        scan.where(F.col("scope") == "all")
        .records()
        .selectExpr(f"map({resource_to_key_sql})[resource] AS kind", "id")
        .where("kind IS NOT NULL")
        .distinct()
    )
    dimension_ids = _read_dimension_ids(store, dimensions.DIMENSIONS_BY_OPTIONAL_KEY)
    return scan.scratch.store(
        landed_ids.join(dimension_ids, ["kind", "id"], "left_anti")
    )


def late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected deals and nulled foreign keys that loading the landed dimensions would fix."""
    inputs = InputFolder(spark, data_dir)
    lookup_dimensions = (
        *dimensions.DIMENSIONS_BY_OPTIONAL_KEY.values(),
        dimensions.FUNNELS,
        dimensions.STAGES,
    )
    pages = inputs.read(tables.LANDED_PAGES)
    scan = PageScan.of(
        pages.where(F.col("resource").isin([d.resource for d in lookup_dimensions]))
    )

    complete_deals = validate_deals(_read_raw_payloads(inputs), inputs).where(
        "is_complete"
    )
    with_parent_funnel = add_lookup_columns(
        complete_deals,
        "stage_id",
        _valid_stages_after_load(inputs, scan),
        parent="pipeline_id",
    )
    optional_keys_sql = ", ".join(
        f"'{key}', {key}" for key in dimensions.DIMENSIONS_BY_OPTIONAL_KEY
    )
    candidates = with_parent_funnel.where("parent = pipeline_id").selectExpr(
        "id AS deal_id",
        f"explode(if(is_admitted, map({optional_keys_sql}), map('admitted', stage_id))) AS (kind, id)",
    )
    late_members = _find_late_arriving_members(inputs, scan).withColumn(
        "is_late", F.lit(True)
    )
    repairs = candidates.join(late_members, ["kind", "id"], "left").where(
        "is_late OR kind = 'admitted'"
    )
    return repairs.selectExpr("deal_id", "kind AS repair", "id AS resolved_id")
