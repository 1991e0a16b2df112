"""Compare full-payload and multi-run jobs against the row-by-row reference implementation."""

from collections import Counter
from contextlib import suppress

import pytest

from funnelhouse import jobs
from funnelhouse.crm.selection import DEFAULT_RUN_AT
from funnelhouse.cross_checks import sql_for
from funnelhouse.sources import tables
from funnelhouse.sources.warehouse import Warehouse
from tests import row_by_row
from tests.comparing import assert_same_rows, assert_same_tables, collect_rows, run_sql
from tests.row_by_row import ModelWarehouse, RunEnded, get_field, with_parsed_payloads


def test_scan_pages(spark, folder):
    columns = (
        "run_at",
        "resource",
        "scope",
        "shard",
        "page_no",
        "pos",
        "payload",
        "id",
    )
    expected = [
        dict(zip(columns, (*listing_key, *position, record, get_field(record, "id"))))
        for listing_key, records in ModelWarehouse(folder).listings.items()
        for *position, record in records or []
    ]
    assert_same_rows(
        with_parsed_payloads(collect_rows(jobs.scan_pages(spark, str(folder)))),
        expected,
    )


def test_sync_deals(spark, folder):
    model = ModelWarehouse(folder)
    for run_at in model.run_times:
        with suppress(RunEnded):
            model.load_deals(run_at)
    merged = with_parsed_payloads(collect_rows(jobs.sync_deals(spark, str(folder))))
    assert_same_rows(merged, model.rows(tables.RAW_DEALS))


def _upsert_raw_deals(folder, versions, synced_at=None):
    rows = ModelWarehouse(folder).tables["raw_deals"]
    for version in versions:
        deal_id = version["deal_id"]
        record = row_by_row.parse_json(version["payload"])
        rows[deal_id] = row_by_row.make_raw_deal(
            deal_id, record, synced_at or version["received_at"]
        )
    return list(rows.values())


def test_sync_deals_from_export(spark, folder):
    selected_seqs = set(
        run_sql(folder, sql_for("select_incremental_deals"))["seq"].to_pylist()
    )
    versions = [
        row
        for row in row_by_row.get_latest_versions(folder)
        if row["seq"] in selected_seqs
    ]
    merged = with_parsed_payloads(
        collect_rows(jobs.sync_deals_from_export(spark, str(folder)))
    )
    assert_same_rows(merged, _upsert_raw_deals(folder, versions, DEFAULT_RUN_AT))


def test_stream_upsert_raw_deals(spark, folder):
    merged = with_parsed_payloads(
        collect_rows(jobs.stream_upsert_raw_deals(spark, str(folder)))
    )
    assert_same_rows(
        merged, _upsert_raw_deals(folder, row_by_row.get_latest_versions(folder))
    )


def test_run_change_counts(spark, folder):
    model, expected = ModelWarehouse(folder), []
    for resource in ("users", "products", "organizations", "contacts", "deals"):
        existing = {
            key: row["payload"] for key, row in model.tables[f"raw_{resource}"].items()
        }
        for run_at in model.run_times:
            loaded = {}
            with suppress(RunEnded):
                for scope in ("won", "ongoing") if resource == "deals" else ("all",):
                    loaded |= {
                        get_field(r, "id"): r
                        for r in model.records(run_at, resource, scope)
                    }
            counts = Counter(inserted=0, changed=0, unchanged=0)
            for key, record in loaded.items():
                is_unchanged = key in existing and row_by_row.json_equal(
                    existing[key], record
                )
                counts[
                    (
                        "unchanged"
                        if is_unchanged
                        else "changed" if key in existing else "inserted"
                    )
                ] += 1
            existing |= loaded
            if loaded:
                expected.append({"run_at": run_at, "resource": resource, **counts})
    assert_same_rows(collect_rows(jobs.run_change_counts(spark, str(folder))), expected)


def check_sync_run(spark, folder, warehouse_dir):
    model, failures = ModelWarehouse(folder), []
    states = model.sync()
    metrics_df = jobs.sync_run(
        spark, str(folder), warehouse_dir, on_error=failures.append
    )

    assert_same_rows(collect_rows(metrics_df), model.rows(tables.DEAL_METRICS))
    assert_same_tables(Warehouse(spark, warehouse_dir), model)
    failed_runs = [
        state["last_synced_at"] for state in states if state["status"] == "error"
    ]
    assert [outcome.run_at for outcome in failures] == failed_runs


def check_sync_first_load(spark, folder, warehouse_dir):
    model = ModelWarehouse(folder, seeded=False)
    states = model.sync()
    deals_df = jobs.sync_first_load(spark, str(folder), warehouse_dir)

    assert_same_rows(collect_rows(deals_df), model.deals_with_pair_counts())
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(tables.SYNC_LOG).count() == len(states)
    for table in tables.CORE_TABLES:
        assert dict(warehouse.read_published(table.name).dtypes) == table.types


def check_sync_run_restart(spark, folder, warehouse_dir):
    model = ModelWarehouse(folder)
    states = model.sync()
    log_rows = collect_rows(jobs.sync_run_restart(spark, str(folder), warehouse_dir))

    for row in log_rows:
        assert (row.pop("error_message") is None) == (row["status"] == "ok")
    assert_same_rows(log_rows, states)
    assert_same_tables(Warehouse(spark, warehouse_dir), model)


def check_stream_sync_runs(spark, folder, warehouse_dir):
    model = ModelWarehouse(folder)
    model.sync()
    deals_df = jobs.stream_sync_runs(spark, str(folder), warehouse_dir)
    assert_same_rows(collect_rows(deals_df), model.deals_with_pair_counts())
    assert_same_tables(Warehouse(spark, warehouse_dir), model)


END_TO_END_CHECKS = {
    "sync_run": check_sync_run,
    "sync_first_load": check_sync_first_load,
    "sync_run_restart": check_sync_run_restart,
    "stream_sync_runs": check_stream_sync_runs,
}


@pytest.mark.parametrize("name", END_TO_END_CHECKS)
def test_end_to_end_load(spark, folder, name, with_its_siblings, tmp_path):
    with_its_siblings(
        lambda job: END_TO_END_CHECKS[job](spark, folder, str(tmp_path / job))
    )


def test_stage_win_probability(spark, folder):
    transitions = run_sql(folder, sql_for("stage_conversion")).to_pylist()
    win_probs = dict.fromkeys((edge["from_stage_id"] for edge in transitions), 0.0)
    for _ in range(5_000):
        next_probs = dict.fromkeys(win_probs, 0.0)
        for edge in transitions:
            target_prob = (
                win_probs.get(edge["to_stage_id"], 0)
                if edge["to_status"] == "ongoing"
                else 0
            )
            next_probs[edge["from_stage_id"]] += edge["share"] * (
                edge["to_status"] == "won" or target_prob
            )
        win_probs = next_probs

    rows = collect_rows(jobs.stage_win_probability(spark, str(folder)))
    assert {row["stage_id"]: row["win_probability"] for row in rows} == pytest.approx(
        win_probs
    )
    assert sum(row["move_count"] for row in rows) == sum(
        edge["move_count"] for edge in transitions
    )


def test_stream_late_dimension_repair(spark, folder):
    fact_df = jobs.stream_late_dimension_repair(spark, str(folder))
    assert_same_rows(collect_rows(fact_df), row_by_row.replay_deal_repairs(folder))


def test_duplicate_organizations(spark, folder):
    expected = row_by_row.duplicate_organizations(folder, max_distance=2)
    assert_same_rows(
        collect_rows(jobs.duplicate_organizations(spark, str(folder))), expected
    )
