"""Idempotent pipeline steps for a sync run. Each step writes its own tables."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.crm import arrivals, dimensions
from funnelhouse.crm.bridges import build_deal_contact_bridge
from funnelhouse.crm.deals import (
    parse_deals,
    resolve_optional_keys,
    validate_deals,
    with_admitted_flag,
)
from funnelhouse.crm.dimensions import Dimension
from funnelhouse.crm.metrics import deal_metrics
from funnelhouse.crm.run_log import RunOutcome
from funnelhouse.errors import ValueConversionError
from funnelhouse.operators import merge
from funnelhouse.operators.lookups import filter_matched
from funnelhouse.plans.concurrency import run_concurrently
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.pages import PageScan
from funnelhouse.sources.tables import Store, Table
from funnelhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def report_listings(warehouse: Warehouse, scan: PageScan) -> DataFrame:
    """Write and return each listing's counts or failure reason. Log totals per run and feed."""
    listings = scan.scratch.store(scan.listings())
    feed = F.expr("if(resource = 'deals', scope || ' deals', resource)")
    totals = listings.groupBy(F.col("run_at").cast("string"), feed).agg(
        F.expr("coalesce(sum(record_count), 0)"), F.count("failure")
    )
    warehouse.upsert(tables.LISTING_REPORTS, listings)
    for *log_args, failed in totals.toLocalIterator():
        level = logging.WARNING if failed else logging.INFO
        logger.log(
            level,
            "run %s, %s: %d records received, %d failed listings",
            *log_args,
            failed,
        )
    return listings


def log_run(warehouse: Warehouse, outcome: RunOutcome, source: str) -> None:
    """Add a run to the sync log, rewriting its monthly partition to keep the folder count low."""
    log_row = outcome.log_row(warehouse.spark, source)
    month = outcome.run_at.astimezone(UTC).strftime("%Y-%m")
    warehouse.rewrite(
        tables.SYNC_LOG, {month}, lambda df: df.unionByName(log_row).hint("rebalance")
    )


def validate_parsed_rows(df: DataFrame, table: Table) -> None:
    """Raise `ValueConversionError` if any row for `table` has a parse error in `unreadable`."""
    invalid = df.where("unreadable IS NOT NULL")
    count, first_error = invalid.agg(
        F.count("*"), F.min(F.struct("id", "unreadable"))
    ).first()
    if count:
        raise ValueConversionError(
            f"{table.name}: unreadable {first_error.unreadable} in {first_error.id} ({count} bad rows)"
        )


def none_if_empty(df: DataFrame) -> DataFrame | None:
    return None if df.isEmpty() else df


def _merge_raw(
    warehouse: Warehouse, dimension: Dimension, incoming: DataFrame | None
) -> bool:
    if incoming is None:
        return False
    existing = warehouse.read(dimension.raw)
    warehouse.replace(
        dimension.raw, merge.upsert_latest(existing, incoming, ["id"], "arrival")
    )
    return True


def load_raw_dimension(
    warehouse: Warehouse, scan: PageScan, dimension: Dimension
) -> bool:
    """Upsert the scan's records into a dimension's raw table and return whether there were any.

    Existing ids missing from the scan are retained. Nothing is written if there are no records.
    """
    return _merge_raw(warehouse, dimension, none_if_empty(dimension.arrivals(scan)))


def _parse_and_validate_dimension(
    warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    typed = dimension.normalize(warehouse)
    if dimension.strict:
        validate_parsed_rows(typed, dimension.typed)
    return typed


def rebuild_typed_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    """Rebuild a typed table from all raw rows. Parse errors are raised before writing."""
    warehouse.replace(
        dimension.typed, _parse_and_validate_dimension(warehouse, dimension)
    )


def _is_typed_table_built(warehouse: Warehouse, dimension: Dimension) -> bool:
    """Check that the typed table exists and is not an empty placeholder for unprocessed raw rows."""
    if not warehouse.is_written(dimension.typed):
        return False
    return (
        not warehouse.read(dimension.typed).isEmpty()
        or dimension.members(warehouse).isEmpty()
    )


def merge_dimensions(
    warehouse: Warehouse,
    arrivals_of: Callable[[Dimension], DataFrame | None],
    in_order: Sequence[Dimension],
) -> None:
    """Upsert the raw rows of dependent dimensions, then rebuild their typed tables in order.

    With no incoming rows, typed tables that are already built are left unchanged, but unparseable
    values in the stored raw rows still raise an error.
    """

    def load(dimension: Dimension) -> bool:
        return _merge_raw(warehouse, dimension, arrivals_of(dimension))

    has_changed = any(
        run_concurrently(warehouse.spark, *(partial(load, dim) for dim in in_order))
    )
    for dimension in in_order:
        typed = _parse_and_validate_dimension(warehouse, dimension)
        if has_changed or not _is_typed_table_built(warehouse, dimension):
            warehouse.replace(dimension.typed, typed)


def load_dimensions(
    warehouse: Warehouse, scan: PageScan, in_order: Sequence[Dimension]
) -> None:
    """Run `merge_dimensions` on the scan's records."""
    merge_dimensions(warehouse, lambda dim: none_if_empty(dim.arrivals(scan)), in_order)


def merge_raw_deals(
    warehouse: Warehouse, written_batch: DataFrame, scratch: Scratch
) -> None:
    """Upsert raw deals, rewriting only affected partitions without shuffling stored payloads."""
    if written_batch.isEmpty():
        return

    def upsert_batch(existing: DataFrame) -> DataFrame:
        # Ongoing deals arrive as a full snapshot, so they mostly replace those of the previous load.
        is_ongoing = F.col("status") == "ongoing"
        is_latest_load = F.col("synced_at") == existing.agg(F.max("synced_at")).scalar()
        batch_has_ongoing = written_batch.agg(F.bool_or(is_ongoing)).scalar()
        is_predicted_match = is_ongoing & is_latest_load & batch_has_ongoing
        return merge.upsert_predicted(
            existing, written_batch, is_predicted_match, scratch
        )

    affected_partitions = warehouse.parts_touched_by(tables.RAW_DEALS, written_batch)
    warehouse.rewrite(tables.RAW_DEALS, affected_partitions, upsert_batch)


def load_raw_deals(warehouse: Warehouse, scan: PageScan) -> None:
    """Upsert the scan's won and ongoing deals into the raw deals table."""
    merge_raw_deals(
        warehouse, scan.scratch.store(arrivals.get_latest_raw_deals(scan)), scan.scratch
    )


def validate_raw_deals(store: Store, scratch: Scratch) -> DataFrame:
    """Parse each raw deal once and return its fact table columns, `is_admitted` and `contact_ids`.

    All deals are revalidated on every call to handle late-arriving stages and owners.
    """
    return with_admitted_flag(
        scratch.store(parse_deals(store.read(tables.RAW_DEALS))), store
    )


def update_fact(warehouse: Warehouse, vetted: DataFrame) -> None:
    """Upsert the admitted deals into the fact table. Parse errors are raised before writing."""
    admitted = vetted.where("is_admitted")
    validate_parsed_rows(admitted, tables.DEALS)
    fact = warehouse.read(tables.DEALS)
    resolved = resolve_optional_keys(admitted, warehouse)
    warehouse.replace(tables.DEALS, merge.upsert(fact, resolved, ["id"], keys=admitted))


def split_deals_by_validity(
    store: Store, records: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split deal records into valid and invalid DataFrames, parsing each payload once.

    Both have the fact table columns, with optional foreign keys not yet validated. Invalid deals
    (rejected or unparseable) also include their `payload` and a `reason`.
    """
    extra_cols = [name for name in records.columns if name not in ("id", "payload")]
    validated = validate_deals(records, store)
    validated = validated.withColumn(
        "payload", F.expr("if(reason IS NULL, NULL, payload)")
    )
    validated = scratch.store(
        validated.select(*tables.DEALS.columns, *extra_cols, "reason", "payload")
    )
    valid = validated.where("reason IS NULL").drop("reason", "payload")
    return valid, validated.where("reason IS NOT NULL")


def rebuild_contact_bridge(warehouse: Warehouse, fact_deals: DataFrame) -> None:
    """Overwrite the bridge table from the deals' `contact_ids` so that stale pairs are removed."""
    pairs = build_deal_contact_bridge(
        fact_deals, dimensions.CONTACTS.members(warehouse)
    )
    warehouse.replace(tables.DEAL_CONTACTS, pairs)


def extend_product_bridge(warehouse: Warehouse, pairs: DataFrame) -> None:
    """Insert new pairs whose deal is in the fact table. Expects distinct pairs; never deletes."""
    matched_pairs = filter_matched(pairs, "deal_id", warehouse.read(tables.DEALS))
    warehouse.insert_absent(tables.DEAL_PRODUCTS, matched_pairs)


def load_deal_products(warehouse: Warehouse, pairs: DataFrame) -> None:
    """Overwrite the raw table with one run's pairs, even if empty, and add them to the bridge."""
    warehouse.replace(tables.RAW_DEAL_PRODUCTS, pairs)
    extend_product_bridge(warehouse, warehouse.read(tables.RAW_DEAL_PRODUCTS))


def refresh_metrics(warehouse: Warehouse) -> None:
    """Recompute metrics from the full fact table. Readers see the old version until it commits."""
    warehouse.replace(
        tables.DEAL_METRICS, deal_metrics(warehouse.read(tables.DEALS), warehouse)
    )


def create_missing_tables(warehouse: Warehouse, target_tables: Sequence[Table]) -> None:
    """Materialize any target tables not yet written, even if no run has populated them."""

    def create(table: Table) -> None:
        warehouse.replace(table, warehouse.read(table))

    run_concurrently(
        warehouse.spark,
        *(partial(create, table) for table in warehouse.unwritten(target_tables)),
    )
