"""Tests that streaming results are unaffected by batching, duplicates, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from funnelhouse import jobs
from funnelhouse.cross_checks import sql_for
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import stream_files
from funnelhouse.sources.seals import COMPLETION_MARKER
from funnelhouse.sources.warehouse import Warehouse
from funnelhouse.streaming.deals import QUARANTINED_VERSIONS
from funnelhouse.streaming.follow import TriggerConfig
from funnelhouse.streaming.landing import LandingZone
from funnelhouse.streaming.repair import PENDING_VERSIONS
from funnelhouse.streaming.runs import run_page_stream
from tests.building import (
    INPUT_TABLES,
    KNOWN_DIMENSIONS,
    RUNS,
    deal,
    create_dataframe,
    land_file,
    page,
    make_version,
    write_file,
)
from tests.comparing import assert_same_rows, assert_same_tables, collect_rows, run_sql
from tests.row_by_row import ModelWarehouse, read_table, replay_deal_repairs

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1, frees_copies=True)


def write_static_inputs(streamed_table: str, input_dir, rows_by_table: dict) -> None:
    for name in INPUT_TABLES.keys() - {streamed_table}:
        write_file(input_dir / f"{name}.parquet", name, rows_by_table.get(name, []))


def crash_after_writes(patcher, write_count: int) -> None:
    original_write = Warehouse._write
    completed_writes = []

    def write_then_crash(*args):
        original_write(*args)
        completed_writes.append(args)
        if len(completed_writes) == write_count:
            raise OSError("made-up loss of the cluster")

    patcher.setattr(Warehouse, "_write", write_then_crash)


@pytest.mark.parametrize(
    "name, streamed, writes_before_crash",
    [
        ("stream_upsert_raw_deals", "deal_export", 1),
        ("stream_normalize_deals", "deal_export", 2),
        ("stream_deal_metrics", "deal_export", 1),
        ("stream_deal_activity", "deal_export", 1),
        ("stream_status_changes", "deal_export", 1),
        ("stream_status_changes", "deal_export", 2),
        ("stream_run_watermarks", "sync_log", 1),
    ],
)
def test_results_are_unaffected_by_batching_restarts_and_replay(
    spark, messy_folder, tmp_path, monkeypatch, name, streamed, writes_before_crash
):
    job = getattr(jobs, name)
    input_dir = tmp_path / "in"
    warehouse_dir = str(tmp_path / "out")
    inputs = {table: read_table(messy_folder, table) for table in INPUT_TABLES}
    write_static_inputs(streamed, input_dir, inputs)
    rows = inputs[streamed]
    if name == "stream_status_changes":
        rows.sort(key=lambda row: row["seq"])
    batch_size = len(rows) // 3

    land_file(input_dir, streamed, rows[:batch_size])
    job(spark, str(input_dir), warehouse_dir, ONE_FILE_PER_BATCH)
    land_file(input_dir, streamed, rows[batch_size : 2 * batch_size])
    land_file(input_dir, streamed, rows[2 * batch_size :] + Random(1).sample(rows, 20))
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        crash_after_writes(patcher, writes_before_crash)
        job(spark, str(input_dir), warehouse_dir, ONE_FILE_PER_BATCH)
    resumed_df = job(spark, str(input_dir), warehouse_dir, ONE_FILE_PER_BATCH)

    assert_same_rows(
        collect_rows(resumed_df), collect_rows(job(spark, str(messy_folder)))
    )
    if name == "stream_normalize_deals":
        validation_results = run_sql(
            messy_folder, sql_for("export_versions")
        ).to_pylist()
        invalid_seqs = [
            row["seq"]
            for row in validation_results
            if row["rejection"] or not row["is_readable"]
        ]
        quarantined_rows = collect_rows(
            Warehouse(spark, warehouse_dir).read(QUARANTINED_VERSIONS)
        )
        assert sorted(row["seq"] for row in quarantined_rows) == sorted(invalid_seqs)


def test_run_is_loaded_exactly_once_after_all_pages_arrive(spark, tmp_path):
    input_dir = tmp_path / "in"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    write_static_inputs("landed_pages", input_dir, KNOWN_DIMENSIONS)

    def sync_and_get_logged_runs(*files, still_landing=True):
        for pages in files:
            land_file(input_dir, "landed_pages", pages)
        jobs.stream_sync_runs(
            spark, str(input_dir), warehouse.path, ONE_FILE_PER_BATCH, still_landing
        )
        return sorted(
            row["last_synced_at"]
            for row in collect_rows(warehouse.read(tables.SYNC_LOG))
        )

    won_page = page("deals", [deal("d1", owner_id="u2")], scope="won")
    early_marker = page(COMPLETION_MARKER, {"page_count": 2})
    next_run_page = page("users", None, run_at=RUNS[1], error="status 502")
    assert (
        sync_and_get_logged_runs([won_page, early_marker], [won_page, next_run_page])
        == []
    )
    assert sync_and_get_logged_runs([page("users", [{"id": "u2"}])]) == RUNS[:1]
    assert sync_and_get_logged_runs([won_page, early_marker]) == RUNS[:1]
    assert sync_and_get_logged_runs(still_landing=False) == RUNS[:2]

    model = ModelWarehouse(input_dir)
    model.sync()
    assert_same_tables(warehouse, model)
    assert warehouse.read_published("worker_waiting_pages").isEmpty()


def test_partitioned_landing_dir_can_be_empty_at_stream_start(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    stream_df = stream_files(spark, str(landing_dir), tables.LANDED_PAGES)
    landed_page = page("users", [{"id": "u1"}])
    pages_df = create_dataframe(
        spark, tables.LANDED_PAGES.schema, [tuple(landed_page.values())]
    )
    pages_df.write.parquet(
        str(landing_dir), mode="append", partitionBy=["run_at", "resource"]
    )

    run_page_stream(
        stream_df, LandingZone(warehouse, lambda: pages_df), ONE_FILE_PER_BATCH
    )
    expected_metadata = {
        name: landed_page.get(name) for name in (*tables.LANDED_PAGES.key, "page_count")
    }
    assert collect_rows(warehouse.read_published("worker_waiting_pages")) == [
        expected_metadata
    ]


def test_run_is_fully_loaded_when_pages_arrive_after_next_run(spark, tmp_path):
    input_dir = tmp_path / "in"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    write_static_inputs("landed_pages", input_dir, KNOWN_DIMENSIONS)
    land_file(input_dir, "landed_pages", [page("users", [{"id": "u2"}])])
    land_file(input_dir, "landed_pages", [page("users", None, run_at=RUNS[1])])
    land_file(
        input_dir,
        "landed_pages",
        [page("deals", [deal("d1", status="won")], scope="won")],
    )
    fact_df = jobs.stream_sync_runs(
        spark, str(input_dir), warehouse.path, ONE_FILE_PER_BATCH
    )

    model = ModelWarehouse(input_dir)
    model.sync()
    assert fact_df.count() == 1
    assert_same_tables(warehouse, model)


def test_interval_trigger_reports_incomplete_run_until_completion_marker_arrives(
    spark, tmp_path, caplog
):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    input_dir, failed_runs = tmp_path / "in", []
    write_static_inputs("landed_pages", input_dir, {})
    land_file(input_dir, "landed_pages", [page("users", None, error="status 502")])
    write_file(
        tmp_path / "seal.parquet",
        "landed_pages",
        [page(COMPLETION_MARKER, {"page_count": 1})],
    )
    with ThreadPoolExecutor() as pool:
        options = {"pace": TriggerConfig("1 second"), "on_error": failed_runs.append}
        stream_future = pool.submit(
            jobs.stream_sync_runs, spark, str(input_dir), **options
        )
        try:
            wait_until(lambda: "1 run(s) lack pages or a seal" in caplog.text)
            assert not failed_runs
            (input_dir / "landed_pages.parquet/seal.parquet").hardlink_to(
                tmp_path / "seal.parquet"
            )
            wait_until(lambda: failed_runs)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [outcome.run_at for outcome in failed_runs] == RUNS[:1]


def test_stale_version_is_ignored_after_batch_job_between_micro_batches(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    warehouse_dir = str(tmp_path / "out")
    write_static_inputs("deal_export", input_dir, KNOWN_DIMENSIONS)
    land_file(input_dir, "deal_export", [make_version(9, deal("d1", status="won"))])
    jobs.stream_upsert_raw_deals(spark, str(input_dir), warehouse_dir)
    jobs.promote_deal_keys(spark, str(input_dir), warehouse_dir)
    land_file(input_dir, "deal_export", [make_version(3, deal("d1"))])
    [row] = jobs.stream_upsert_raw_deals(spark, str(input_dir), warehouse_dir).collect()
    assert row.status == "won"


def test_micro_batch_recomputes_only_affected_month_partitions(spark, tmp_path):
    input_dir = tmp_path / "in"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    write_static_inputs("deal_export", input_dir, KNOWN_DIMENSIONS)
    first_batch = [
        make_version(1, deal("stays", created_at="2023-05-01")),
        make_version(2, deal("moves")),
    ]
    land_file(input_dir, "deal_export", first_batch)
    land_file(
        input_dir,
        "deal_export",
        [make_version(3, deal("moves", status="won", closed_at="2024-06-01"))],
    )
    metrics = collect_rows(
        jobs.stream_deal_metrics(
            spark, str(input_dir), warehouse.path, ONE_FILE_PER_BATCH
        )
    )

    assert {row["month"]: row["status"] for row in metrics} == {
        "2023-05": "ongoing",
        "2024-06": "won",
    }
    partition_dirs = [
        path.split("/counted_deals/")[1]
        for path in warehouse.current_folders("counted_deals")
    ]
    assert partition_dirs == ["00000001/part=2023-05", "00000002/part=2024-06"]


def test_pending_versions_are_released_and_foreign_keys_repaired_after_crash(
    spark, tmp_path, monkeypatch
):
    def make_dimension_pages(run_index, pipeline_id, **extra_listings):
        stages_page = page(
            "pipeline_stages", [{"id": "late"}], pipeline_id, RUNS[run_index]
        )
        listings = {"pipelines": [{"id": pipeline_id}]} | extra_listings
        return [
            stages_page,
            *(
                page(name, rows, run_at=RUNS[run_index])
                for name, rows in listings.items()
            ),
        ]

    def run_repair_stream():
        return collect_rows(
            jobs.stream_late_dimension_repair(
                spark, str(input_dir), warehouse.path, ONE_FILE_PER_BATCH
            )
        )

    input_dir = tmp_path / "in"
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for name in INPUT_TABLES.keys() - {"deal_export", "landed_pages"}:
        write_file(input_dir / f"{name}.parquet", name, KNOWN_DIMENSIONS.get(name, []))
    early_deals = [
        deal("waits", stage_id="late"),
        deal("heals", owner_id="u2"),
        deal("bad", amount="x"),
    ]
    land_file(
        input_dir,
        "deal_export",
        [make_version(seq, record) for seq, record in enumerate(early_deals)] * 2,
    )
    land_file(input_dir, "landed_pages", [])
    assert [(row["id"], row["owner_id"]) for row in run_repair_stream()] == [
        ("heals", None)
    ]

    stages_page, *remaining_pages = make_dimension_pages(0, "pl1", users=[{"id": "u2"}])
    land_file(input_dir, "landed_pages", [stages_page])
    land_file(
        input_dir, "landed_pages", remaining_pages + make_dimension_pages(1, "pl2")
    )
    on_time_deal, late_deal = (
        deal(name, stage_id="late") for name in ("on time", "after the move")
    )
    land_file(
        input_dir,
        "deal_export",
        [make_version(3, on_time_deal, RUNS[0]), make_version(4, late_deal, RUNS[1])],
    )
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        crash_after_writes(patcher, 8)
        run_repair_stream()

    rows = run_repair_stream()
    assert_same_rows(rows, replay_deal_repairs(input_dir))
    outcomes = {row["id"]: (row["owner_id"], row["released_at"]) for row in rows}
    assert outcomes == {
        "waits": (None, RUNS[0]),
        "heals": ("u2", None),
        "on time": (None, None),
    }
    pending_versions = sorted(
        (row["id"], row["reason"])
        for row in collect_rows(warehouse.read(PENDING_VERSIONS))
    )
    assert pending_versions == [
        ("after the move", "stage_mismatch"),
        ("bad", "unreadable_amount"),
    ]
