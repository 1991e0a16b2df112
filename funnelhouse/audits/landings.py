"""Audits that compare landed records with earlier runs and with the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelhouse.crm import arrivals, deal_fields, dimensions
from funnelhouse.functions.fields import read_fields, text
from funnelhouse.functions.json_text import canonicalize_json
from funnelhouse.operators.lookups import add_lookup_columns, filter_unmatched
from funnelhouse.operators.merge import latest_per_key
from funnelhouse.sources import tables
from funnelhouse.sources.export import current_versions
from funnelhouse.sources.inputs import InputFolder
from funnelhouse.sources.pages import PageScan, is_listing
from funnelhouse.sources.tables import Store, Table

# Raw tables for the snapshot resources that grow with the business.
_RAW_TABLES_BY_RESOURCE = {
    dimension.resource: dimension.raw
    for dimension in (
        dimensions.USERS,
        dimensions.PRODUCTS,
        dimensions.ORGANIZATIONS,
        dimensions.CONTACTS,
    )
}


def _read_stored_records(
    store: Store, tables_by_resource: dict[str, Table]
) -> DataFrame:
    resource_dfs = (
        store.read(table).selectExpr(
            f"'{resource}' AS resource", "id", "payload", "synced_at"
        )
        for resource, table in tables_by_resource.items()
    )
    return reduce(DataFrame.unionByName, resource_dfs)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and JSON types of landed records, per run and resource.

    `is_new` flags the first appearance of a (field, type) pair, except in the resource's first run.
    """
    scan = PageScan.of(
        InputFolder(spark, data_dir).read(tables.LANDED_PAGES), "member_types"
    )
    field_key = ["resource", "member_name", "json_type"]
    field_counts = scan.scratch.store(
        scan.records()
        .select(
            "run_at",
            "resource",
            F.explode("member_types").alias("member_name", "json_type"),
        )
        .groupBy("run_at", *field_key)
        .agg(F.count("*").alias("record_count"))
    )
    # Every record has exactly one id field, so summing its counts gives the run's record count.
    run_totals = (
        field_counts.where("member_name = 'id'")
        .groupBy("run_at", "resource")
        .agg(F.sum("record_count").alias("all_records"))
        .withColumn(
            "first_run_at", F.min("run_at").over(Window.partitionBy("resource"))
        )
    )
    first_seen = field_counts.groupBy(field_key).agg(
        F.min("run_at").alias("first_seen_at")
    )
    return (
        field_counts.join(first_seen, field_key)
        .join(run_totals, ["run_at", "resource"])
        .selectExpr(
            *field_counts.columns,
            "record_count / all_records AS share",
            "run_at = first_seen_at AND run_at > first_run_at AS is_new",
        )
    )


def run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, changed and unchanged records per run and resource.

    Records are compared as canonical JSON, ignoring whitespace, escaping and key order.
    Only their fingerprints are shuffled.
    """
    inputs = InputFolder(spark, data_dir)
    raw_tables = _RAW_TABLES_BY_RESOURCE | {"deals": tables.RAW_DEALS}
    pages = inputs.read(tables.LANDED_PAGES).where(F.col("resource").isin(*raw_tables))
    scan = PageScan.of(pages, "fingerprint")

    version_key = ["resource", "id", "run_at"]
    snapshots, deals = (
        latest_per_key(
            landed.select(*version_key, "fingerprint", "arrival"),
            version_key,
            "arrival",
        )
        for landed in (
            arrivals.read_snapshot_records(scan, *_RAW_TABLES_BY_RESOURCE),
            arrivals.read_deal_records(scan),
        )
    )
    stored = _read_stored_records(inputs, raw_tables).selectExpr(
        "resource", "id", f"xxhash64({canonicalize_json('payload')}) AS fingerprint"
    )
    # Each record has at most one row per run here. The stored row has a null run_at and sorts first.
    record_window = Window.partitionBy("resource", "id").orderBy(
        F.asc_nulls_first("run_at")
    )
    return (
        snapshots.drop("arrival")
        .unionByName(deals.drop("arrival"))
        .unionByName(stored, allowMissingColumns=True)
        .withColumn(
            "is_same", F.lag("fingerprint").over(record_window) == F.col("fingerprint")
        )
        .where("run_at IS NOT NULL")
        .groupBy("run_at", "resource")
        .agg(
            F.expr("count_if(is_same IS NULL) AS inserted"),
            F.expr("count_if(NOT is_same) AS changed"),
            F.expr("count_if(is_same) AS unchanged"),
        )
    )


def vanished_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored users, products, organizations and contacts that the CRM no longer lists.

    Upserts never delete. Each resource is checked against its latest valid listing, if it has one.
    """
    inputs = InputFolder(spark, data_dir)
    is_snapshot = F.col("resource").isin(*_RAW_TABLES_BY_RESOURCE) & (
        F.col("scope") == "all"
    )
    latest_scan = PageScan.of(
        inputs.read(tables.LANDED_PAGES).where(is_snapshot)
    ).latest_sound()
    listed_ids = latest_scan.records().select("resource", "id").distinct()
    stored = read_fields(
        _read_stored_records(inputs, _RAW_TABLES_BY_RESOURCE), name=text("name")
    ).drop("payload")
    # Avoid an anti join: Spark would push it below the JSON parsing and shuffle the payloads.
    joined = stored.join(
        listed_ids.withColumn("is_listed", F.lit(True)), ["resource", "id"], "left"
    )
    # Small enough to broadcast: one row per resource.
    listing_times = F.broadcast(
        latest_scan.sound_listings().selectExpr("resource", "run_at AS checked_at")
    )
    missing_records = joined.where("is_listed IS NULL").join(listing_times, "resource")
    return missing_records.select("resource", "id", "name", "synced_at", "checked_at")


def stale_ongoing_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ongoing deals in the fact table that the CRM lists as neither ongoing nor won.

    `export_status` is each deal's current status in the change export.
    """
    inputs = InputFolder(spark, data_dir)
    deal_pages = inputs.read(tables.LANDED_PAGES).where(
        is_listing("deals", *arrivals.DEAL_SCOPES)
    )
    scan = PageScan.of(deal_pages)
    ongoing_scan = scan.where(is_listing("deals", "ongoing")).latest_sound()
    won_scan = scan.where(is_listing("deals", "won"))
    listed_deals = ongoing_scan.records().unionByName(won_scan.records())
    checked_at = ongoing_scan.sound_listings().agg(F.max("run_at")).scalar()

    stored_deals = inputs.read(tables.DEALS).where("status = 'ongoing'")
    stale_deals = scan.scratch.store(
        filter_unmatched(
            stored_deals, "id", listed_deals.select("id").distinct()
        ).select(
            "id", "pipeline_id", "owner_id", "amount", checked_at.alias("checked_at")
        )
    ).where("checked_at IS NOT NULL")
    latest_versions = current_versions(
        inputs.read(tables.DEAL_EXPORT), status=deal_fields.STATUS
    )
    return add_lookup_columns(
        stale_deals,
        "id",
        latest_versions.withColumnRenamed("deal_id", "id"),
        export_status="status",
    )
