"""Inspect the landed pages without loading them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.crm import arrivals, dimensions
from funnelhouse.functions.fields import read_fields, text
from funnelhouse.operators.merge import latest_per_key
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder
from funnelhouse.sources.pages import (
    CHILD_RESOURCES,
    LISTING_KEY,
    PAGE_KEY,
    REQUEST_KEY,
    PageScan,
    is_listing,
    parse_pages,
    get_request_outcomes,
)

_PRODUCT_BUCKETS = 1024


def _read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputFolder(spark, data_dir).read(tables.LANDED_PAGES)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from successful listings, with page key, position and full payload."""
    records = PageScan.of(_read_landed_pages(spark, data_dir), "payload").records()
    return records.select(*PAGE_KEY, "pos", "id", "payload")


def scan_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each snapshot dimension from its latest successful listing."""
    resources = [dimension.resource for dimension in dimensions.SNAPSHOT_DIMENSIONS]
    scan = PageScan.of(
        _read_landed_pages(spark, data_dir).where(F.col("resource").isin(resources)),
        "payload",
    )
    latest = arrivals.read_snapshot_records(scan.latest_sound(), *resources)
    parsed = read_fields(latest, name=text("name"))
    records = parsed.select("resource", "id", "name", "run_at", "arrival")
    return latest_per_key(records, ["resource", "id"], "arrival").drop("arrival")


def scan_product_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deals ever listed for each stored product, with first and last seen run times."""
    inputs = InputFolder(spark, data_dir)
    scan = PageScan.of(
        inputs.read(tables.LANDED_PAGES).where(is_listing("deal_products"))
    )
    listings = arrivals.scan_product_listings(scan, dimensions.PRODUCTS.members(inputs))
    return (
        listings.records()
        .groupBy(F.col("scope").alias("product_id"), F.col("id").alias("deal_id"))
        .agg(
            F.min("run_at").alias("first_run_at"), F.max("run_at").alias("last_run_at")
        )
    )


def union_deal_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and deal, with the feed of its latest record and its record count."""
    feeds = _read_landed_pages(spark, data_dir).where(
        is_listing("deals", *arrivals.DEAL_SCOPES)
    )
    return (
        arrivals.read_deal_records(PageScan.of(feeds))
        .groupBy("run_at", F.col("id").alias("deal_id"))
        .agg(
            F.max_by("scope", "arrival").alias("scope"),
            F.count("*").alias("arrival_count"),
        )
    )


def scan_failed_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed request with the failing page, the reason, and whether it ends the run."""
    outcomes = get_request_outcomes(parse_pages(_read_landed_pages(spark, data_dir)))
    return outcomes.where("reason IS NOT NULL").select(
        *REQUEST_KEY,
        F.col("end_page").alias("page_no"),
        "reason",
        "error",
        (~F.col("resource").isin(*CHILD_RESOURCES)).alias("ends_run"),
    )


def count_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, records and distinct ids received per run, resource and deal feed."""
    scan = PageScan.of(
        _read_landed_pages(spark, data_dir).where(
            ~F.col("resource").isin(*CHILD_RESOURCES)
        )
    )
    records = scan.records()
    id_counts = records.groupBy(LISTING_KEY).agg(
        F.countDistinct("id").alias("id_count")
    )
    successful_listings = scan.listings().where("failure IS NULL").drop("failure")
    return successful_listings.join(id_counts, LISTING_KEY, "left").fillna(
        0, ["id_count"]
    )


def count_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stages per funnel and deals per product received in each run, with totals.

    Parents with no children have a count of 0. Parents whose listing failed are excluded.
    """
    inputs = InputFolder(spark, data_dir)
    pages = inputs.read(tables.LANDED_PAGES)
    is_child = F.col("resource").isin(*CHILD_RESOURCES)
    scan = PageScan.of(pages.where(is_child | is_listing("pipelines", "all")))
    runs = pages.select("run_at").distinct()

    # Every run requests every stored product. Salt the cross join so neither side needs a broadcast.
    salted_runs = runs.selectExpr(
        "run_at", f"explode(sequence(0L, {_PRODUCT_BUCKETS - 1})) AS lot"
    )
    products = (
        dimensions.PRODUCTS.members(inputs)
        .selectExpr("id", f"pmod(xxhash64(id), {_PRODUCT_BUCKETS}) AS lot")
        .join(salted_runs, "lot")
        .selectExpr("run_at", "'deal_products' AS resource", "id AS scope")
    )
    funnels = arrivals.read_listed_funnels(scan).selectExpr(
        "run_at", "'pipeline_stages' AS resource", "scope"
    )
    child_counts = scan.scratch.store(
        products.unionByName(funnels)
        .join(scan.where(is_child).listings(), LISTING_KEY, "left")
        .where("failure IS NULL")
        .selectExpr(
            "run_at",
            "resource",
            "scope AS parent_id",
            "false AS is_total",
            "coalesce(record_count, 0) AS child_count",
        )
    )

    run_resources = runs.select(
        "run_at", F.explode(F.lit(list(CHILD_RESOURCES))).alias("resource")
    )
    totals = (
        child_counts.unionByName(run_resources, allowMissingColumns=True)
        .groupBy("run_at", "resource")
        .agg(
            F.expr("true AS is_total"),
            F.expr("coalesce(sum(child_count), 0) AS child_count"),
        )
    )
    return child_counts.unionByName(totals, allowMissingColumns=True)
