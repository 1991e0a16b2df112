"""Tests for selecting and loading deals from the change export."""

from datetime import UTC, datetime

from funnelhouse import jobs
from funnelhouse.crm.selection import DEFAULT_RUN_AT
from funnelhouse.sources import tables
from funnelhouse.sources.warehouse import Warehouse
from tests.building import (
    KNOWN_DIMENSIONS,
    parse_utc,
    deal,
    log_row,
    raw,
    make_version,
    write_inputs,
)
from tests.comparing import assert_same_rows, collect_rows


def test_bounds_are_inclusive_and_truncated_to_seconds(spark, tmp_path):
    def make_won_deal(
        deal_id, closed_at="2025-06-01T00:00:00Z", updated_at="2025-06-30T11:00:00Z"
    ):
        return deal(deal_id, status="won", closed_at=closed_at, updated_at=updated_at)

    deals = [
        make_won_deal("changed at the bound"),
        make_won_deal("changed before it", updated_at="2025-06-30T10:59:59.999999Z"),
        make_won_deal("closed at the bound", closed_at="2024-06-30T00:00:00Z"),
        make_won_deal("closed before it", closed_at="2024-06-29T23:59:59.999999Z"),
        deal("ongoing without dates", updated_at=""),
    ]
    log_rows = [
        log_row(parse_utc("2025-06-30 12:00:00.9")),
        log_row(parse_utc("2025-06-30 18:00"), "error"),
    ]
    versions = [make_version(seq, record) for seq, record in enumerate(deals)]
    input_dir = str(write_inputs(tmp_path, deal_export=versions, sync_log=log_rows))

    def get_selected_ids(source):
        batch_df = jobs.select_incremental_deals(spark, input_dir, source=source)
        return {row.deal_id for row in batch_df.collect()}

    expected = {"changed at the bound", "closed at the bound", "ongoing without dates"}
    assert get_selected_ids("worker") == expected
    assert get_selected_ids("without watermark") == expected | {"changed before it"}


def test_incremental_load_is_idempotent(spark, messy_folder, tmp_path):
    first_result, second_result = (
        collect_rows(
            jobs.sync_deals_from_export(
                spark, str(messy_folder), str(tmp_path), DEFAULT_RUN_AT
            )
        )
        for _ in range(2)
    )
    assert_same_rows(first_result, second_result)
    log_rows = collect_rows(Warehouse(spark, str(tmp_path)).read(tables.SYNC_LOG))
    assert [
        row["status"] for row in log_rows if row["last_synced_at"] == DEFAULT_RUN_AT
    ] == ["ok"]


def test_backfill_counts_or_quarantines_every_selected_deal(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.01")
    metrics = collect_rows(
        jobs.backfill_from_export(spark, input_dir, str(tmp_path), DEFAULT_RUN_AT)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    raw_rows, fact_rows, quarantined_rows = (
        collect_rows(warehouse.read(table))
        for table in (tables.RAW_DEALS, tables.DEALS, tables.QUARANTINED_DEALS)
    )
    assert sorted(row["id"] for row in raw_rows) == sorted(
        row["id"] for row in fact_rows + quarantined_rows
    )
    assert sum(row["deal_count"] for row in metrics) == len(fact_rows)
    assert {row["synced_at"] for row in raw_rows} == {DEFAULT_RUN_AT}
    assert quarantined_rows and all(
        row["reason"] and row["payload"] for row in quarantined_rows
    )


def test_lost_status_survives_normalization_and_persistent_warehouse_uses_current_time(
    spark, tmp_path
):
    lost_deals = [
        deal("lost", status="lost"),
        deal("rejected", status="paused", stage_id="ghost"),
        deal("unreadable", status="lost", amount="1,50"),
    ]
    stored = [raw(deal(record["id"]), status="ongoing") for record in lost_deals]
    versions = [make_version(seq, record) for seq, record in enumerate(lost_deals)]
    input_dir = write_inputs(
        tmp_path / "in", deal_export=versions, raw_deals=stored, **KNOWN_DIMENSIONS
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    started_at = datetime.now(UTC)
    jobs.normalize_deals(spark, str(input_dir), warehouse.path)
    fact_df = jobs.sync_lost_deals(spark, str(input_dir), warehouse.path)

    assert sorted(
        fact_df.select("id", "status", "refreshed", "raw_status").collect()
    ) == [
        ("lost", "lost", True, "lost"),
        ("rejected", "ongoing", False, "paused"),
        ("unreadable", "ongoing", False, "ongoing"),
    ]
    renormalized_df = jobs.normalize_deals(spark, str(input_dir), warehouse.path)
    assert_same_rows(
        collect_rows(renormalized_df),
        collect_rows(fact_df.select(renormalized_df.columns)),
    )
    quarantined_rows = collect_rows(warehouse.read(tables.QUARANTINED_DEALS))
    assert {row["reason"] for row in quarantined_rows} == {
        "unknown_stage",
        "unreadable_amount",
    }
    assert (
        max(row["synced_at"] for row in collect_rows(warehouse.read(tables.RAW_DEALS)))
        >= started_at
    )
