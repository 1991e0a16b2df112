"""Tests for warehouse state across consecutive worker runs, based on a four-run scenario."""

from random import Random

import pytest
from pyspark.sql import functions as F

from funnelhouse import jobs
from funnelhouse.crm import arrivals, deals, run_log
from funnelhouse.functions.fields import read_fields
from funnelhouse.plans import steps
from funnelhouse.plans.backlog import read_runs
from funnelhouse.plans.worker import Worker
from funnelhouse.scratch import Scratch
from funnelhouse.sources import tables
from funnelhouse.sources.inputs import InputFolder, open_warehouse
from funnelhouse.sources.pages import parse_pages
from funnelhouse.streaming.landing import LandingZone
from tests.building import (
    INPUT_TABLES,
    KNOWN_DIMENSIONS,
    RUNS,
    parse_utc,
    deal,
    land_file,
    log_row,
    page,
    raw,
    write_file,
    write_inputs,
)
from tests.comparing import assert_same_tables, collect_rows
from tests.row_by_row import ModelWarehouse


def make_run_pages(run_at, **listings):
    """Build one page per listing. Keyword names are `resource` or `resource__scope`."""
    return [
        page(resource, records, scope=scope or "all", run_at=run_at)
        for name, records in listings.items()
        for resource, _, scope in [name.partition("__")]
    ]


MULTI_RUN_PAGES = [
    *make_run_pages(
        RUNS[0],
        deals__won=[deal("in both feeds", status="won")],
        deals__ongoing=[
            deal("in both feeds"),
            deal("sent twice", name="first"),
            deal("sent twice", name="second"),
            deal("waits for stage", stage_id="late"),
            deal("waits for owner", owner_id="late"),
            deal("goes back", updated_at="2024-01-05T00:00:00Z"),
            deal("goes bad", name="as admitted", contact_ids=["c1"]),
        ],
        deal_products__p1=[{"id": "goes bad"}, {"id": "waits for stage"}],
    ),
    *make_run_pages(
        RUNS[1],
        users=[{"id": "late"}],
        pipelines=[{"id": "pl1"}, {"id": "pl3"}],
        pipeline_stages__pl1=[{"id": "late", "pipeline_id": "pl2"}],
        pipeline_stages__pl2=[{"id": "of an unlisted funnel"}],
        pipeline_stages__pl3=None,
        deals__ongoing=[
            deal("goes back"),
            deal("goes bad", stage_id="ghost", contact_ids=[7]),
        ],
        deal_products__p1=[],
        deal_products__p2=None,
    ),
    *make_run_pages(
        RUNS[2], deals__won=[deal("unreadable", status="won", amount="1,50")]
    ),
    *make_run_pages(
        RUNS[3], sources=[{"id": "s1"}], campaigns=None, contacts=[{"id": "never"}]
    ),
]


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory):
    """Return a snapshot of all tables after each run."""
    input_dir = tmp_path_factory.mktemp("story")
    input_dir = str(
        write_inputs(input_dir, landed_pages=MULTI_RUN_PAGES, **KNOWN_DIMENSIONS)
    )
    warehouse = open_warehouse(spark, None, seed_dir=input_dir)
    return [
        {
            table: warehouse.read(table)
            for table in (*tables.CORE_TABLES, tables.LISTING_REPORTS)
        }
        for _ in Worker(warehouse).sync_each(
            InputFolder(spark, input_dir).read(tables.LANDED_PAGES)
        )
    ]


@pytest.fixture
def after(states):
    """Return a function that collects a table's rows after the run with the given index."""
    return lambda run_index, table: collect_rows(states[run_index][table])


def index_by_id(rows):
    return {row["id"]: row for row in rows}


def test_last_write_wins_regardless_of_updated_at(after):
    assert index_by_id(after(0, tables.DEALS))["in both feeds"]["status"] == "ongoing"
    assert index_by_id(after(0, tables.DEALS))["sent twice"]["name"] == "second"
    assert index_by_id(after(1, tables.DEALS))["goes back"]["updated_at"] == parse_utc(
        "2024-01-02"
    )


def test_late_arriving_dimensions_repair_deals_without_redelivery(after):
    first_snapshot = index_by_id(after(0, tables.DEALS))
    second_snapshot = index_by_id(after(1, tables.DEALS))
    assert (
        "waits for stage" not in first_snapshot and "waits for stage" in second_snapshot
    )
    assert first_snapshot["waits for owner"]["owner_id"] is None
    assert second_snapshot["waits for owner"]["owner_id"] == "late"


def test_rejected_deal_update_keeps_existing_row_but_updates_contacts(after):
    assert index_by_id(after(1, tables.DEALS))["goes bad"]["name"] == "as admitted"
    assert after(1, tables.DEAL_CONTACTS) == [
        {"deal_id": "goes bad", "contact_id": "7"}
    ]


def test_raw_deal_products_are_replaced_while_bridge_table_is_append_only(after):
    assert (
        len(after(0, tables.RAW_DEAL_PRODUCTS)) == 2
        and after(1, tables.RAW_DEAL_PRODUCTS) == []
    )
    assert after(1, tables.DEAL_PRODUCTS) == [
        {"deal_id": "goes bad", "product_id": "p1"}
    ]


def test_failed_child_listings_are_reported_and_skipped(after):
    assert "pl3" in index_by_id(after(1, tables.FUNNELS))
    assert index_by_id(after(1, tables.STAGES)).keys() == {"st1", "st2", "late"}
    reports = [
        row for row in after(1, tables.LISTING_REPORTS) if row["run_at"] == RUNS[1]
    ]
    assert {row["scope"] for row in reports if row["failure"]} == {"pl3", "p2"}


def test_unparseable_value_is_stored_raw_and_leaves_typed_tables_unchanged(after):
    assert "unreadable" in index_by_id(after(2, tables.RAW_DEALS))
    assert index_by_id(after(2, tables.DEALS)) == index_by_id(after(1, tables.DEALS))
    assert after(2, tables.DEAL_METRICS) == after(1, tables.DEAL_METRICS)


def test_failed_listing_aborts_run_at_its_step(after):
    assert "s1" in index_by_id(after(3, tables.SOURCES))
    assert "never" not in index_by_id(after(3, tables.RAW_CONTACTS))


def test_each_run_is_logged_once_with_status_and_error_message(after):
    log = sorted(after(3, tables.SYNC_LOG), key=lambda row: row["last_synced_at"])
    assert [row["status"] for row in log] == ["ok", "ok", "error", "error"]
    assert "1,50" in log[2]["error_message"] and "campaigns" in log[3]["error_message"]


def test_run_writes_only_changed_data(states):
    def get_input_files(run_index, table):
        return set(states[run_index][table].inputFiles())

    for table in (
        tables.RAW_CONTACTS,
        tables.CONTACTS,
        tables.RAW_USERS,
        tables.STAGES,
    ):
        assert get_input_files(1, table) == get_input_files(2, table)
    assert get_input_files(1, tables.RAW_DEALS) < get_input_files(2, tables.RAW_DEALS)


def test_published_warehouse_has_one_version_of_each_table(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in", landed_pages=MULTI_RUN_PAGES, **KNOWN_DIMENSIONS
    )
    warehouse = open_warehouse(spark, str(tmp_path / "out"))
    model = ModelWarehouse(input_dir)
    summary = collect_rows(
        jobs.publish_warehouse(spark, str(input_dir), warehouse.path)
    )
    log_row_count = len(model.sync())

    assert_same_tables(warehouse, model)
    assert len(summary) == 23
    assert {row["table_name"] for row in summary} < {*warehouse.table_names()}
    for name, row_count, latest_synced_at in (row.values() for row in summary):
        sync_times = [
            row["synced_at"]
            for row in model.tables[name].values()
            if name.startswith("raw_")
        ]
        assert row_count == (
            log_row_count if name == "sync_log" else len(model.tables[name])
        )
        assert latest_synced_at == max(
            sync_times, default=None
        ) and not warehouse.superseded_folders(name)


def test_backlog_batches_cover_every_unlogged_run(spark, tmp_path):
    pages = [page("users", [], run_at=run_at) for run_at in RUNS]
    inputs = InputFolder(
        spark, write_inputs(tmp_path, landed_pages=pages, sync_log=[log_row(RUNS[0])])
    )
    pages = inputs.read(tables.LANDED_PAGES)
    log = inputs.read(tables.SYNC_LOG)
    assert list(run_log.iter_unlogged_run_batches(pages, log, "worker", 3)) == [
        RUNS[1:4],
        RUNS[4:7],
        RUNS[7:],
    ]


def test_new_warehouse_plans_static_listings_then_discovered_child_listings(
    spark, tmp_path
):
    def get_planned_requests():
        plan_df = jobs.plan_next_requests(spark, str(tmp_path), RUNS[0])
        return {
            (row["resource"], row["scope"], row["updated_since"])
            for row in collect_rows(plan_df)
        }

    static_requests = get_planned_requests()
    assert len(static_requests) == 9 and ("deals", "won", None) in static_requests
    pages = make_run_pages(RUNS[0], pipelines=[{"id": "pl9"}], products=[{"id": "p9"}])
    write_file(tmp_path / "landed_pages.parquet", "landed_pages", pages)
    assert get_planned_requests() - static_requests == {
        ("pipeline_stages", "pl9", None),
        ("deal_products", "p9", None),
    }


def test_each_error_type_aborts_run_at_expected_step(spark, tmp_path):
    def make_pages(run_index, **overrides):
        listings = {
            "users": [{"id": "u1"}],
            "products": [{"id": f"p of {run_index}"}],
            "deals__won": [deal(f"won in {run_index}")],
            "deals__ongoing": [deal(f"ongoing in {run_index}")],
            "pipelines": [{"id": "pl1"}],
            "pipeline_stages__pl1": [{"id": "st1"}, {"id": f"st of {run_index}"}],
        }
        return make_run_pages(RUNS[run_index], **listings | overrides)

    pages = [
        *make_pages(0, users=[{"id": "u1", "active": "maybe"}]),
        *make_pages(1, users=None),
        *make_pages(2, deals__won=None),
        *make_pages(3, deals__ongoing=None),
        *make_pages(4, pipelines=None),
        *make_pages(5, pipelines=[{"id": "pl1", "order": "first"}]),
        *make_pages(6, pipeline_stages__pl1=[{"id": "st1", "index": 1.5}]),
    ]
    input_dir = write_inputs(tmp_path, landed_pages=pages, **KNOWN_DIMENSIONS)
    warehouse = open_warehouse(spark, None, seed_dir=str(input_dir))
    outcomes = Worker(warehouse).sync(
        InputFolder(spark, input_dir).read(tables.LANDED_PAGES)
    )

    model = ModelWarehouse(input_dir)
    assert (
        [o.status for o in outcomes]
        == [s["status"] for s in model.sync()]
        == ["error"] * 7
    )
    assert_same_tables(warehouse, model)


def test_crashed_run_is_retried_and_completed_run_is_skipped(
    spark, tmp_path, monkeypatch
):
    def crash(_):
        raise OSError("made-up loss of the cluster")

    first_run_pages = [row for row in MULTI_RUN_PAGES if row["run_at"] == RUNS[0]]
    input_dir = write_inputs(
        tmp_path / "in", landed_pages=first_run_pages, **KNOWN_DIMENSIONS
    )
    pages_df = InputFolder(spark, input_dir).read(tables.LANDED_PAGES)
    warehouse = open_warehouse(spark, str(tmp_path / "out"), seed_dir=str(input_dir))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(steps, "refresh_metrics", crash)
        Worker(warehouse).sync(pages_df)
    assert warehouse.read(tables.SYNC_LOG).isEmpty()

    assert [outcome.status for outcome in Worker(warehouse).sync(pages_df)] == ["ok"]
    model = ModelWarehouse(input_dir)
    model.sync()
    assert_same_tables(warehouse, model)

    files = sorted((tmp_path / "out").rglob("*"))
    assert Worker(warehouse).sync(pages_df) == []
    assert sorted((tmp_path / "out").rglob("*")) == files


def spy_on_payload_parsing(monkeypatch, module, measure) -> list:
    """Patch `module.read_fields` to append `measure(df)` to the returned list on each call."""
    measurements = []

    def measure_and_read(df, **fields):
        measurements.append(measure(df))
        return read_fields(df, **fields)

    monkeypatch.setattr(module, "read_fields", measure_and_read)
    return measurements


def test_backlog_parses_each_deal_version_once_for_fact_table(
    spark, tmp_path, monkeypatch
):
    existing_deals = [raw(deal(f"d{index}", stage_id="late")) for index in range(10)]
    pages = [
        *make_run_pages(RUNS[0], deals__won=[deal("new")]),
        *make_run_pages(
            RUNS[1],
            deals__won=[deal("d0", name="of a failed run")],
            deals__ongoing=None,
        ),
        *make_run_pages(
            RUNS[2], pipelines=[{"id": "pl1"}], pipeline_stages__pl1=[{"id": "late"}]
        ),
    ]
    input_dir = write_inputs(
        tmp_path, landed_pages=pages, raw_deals=existing_deals, **KNOWN_DIMENSIONS
    )
    counts = spy_on_payload_parsing(monkeypatch, deals, lambda df: df.count())
    deals_by_id = index_by_id(
        collect_rows(jobs.stream_sync_runs(spark, str(input_dir)))
    )

    assert len(deals_by_id) == 11 and deals_by_id["d0"]["name"] == "of a failed run"
    assert counts == [11, 1]


def test_stream_keeps_bodies_only_for_completion_markers(spark, tmp_path, monkeypatch):
    def capture_bodies(_, batch_df):
        bodies.update(batch_df.select("resource", "body").collect())

    bodies = {}
    pages = make_run_pages(RUNS[0], users=[{"id": "u1"}], seal={"page_count": 1})
    input_dir = write_inputs(tmp_path / "in", landed_pages=pages)
    monkeypatch.setattr(LandingZone, "take_in", capture_bodies)
    jobs.stream_sync_runs(spark, str(input_dir), str(tmp_path / "out"))

    assert bodies == {"users": None, "seal": '{"page_count": 1}'}
    assert len(list(tmp_path.glob("out/_checkpoints/runs/sources/*"))) == 1


def test_skewed_file_sizes_are_balanced_across_tasks(spark, tmp_path, monkeypatch):
    def get_max_partition_fraction(df):
        counts = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        return max(counts) / sum(counts)

    inputs = KNOWN_DIMENSIONS | {
        "landed_pages": make_run_pages(RUNS[0], deals__won=[deal("new")])
    }
    for name in INPUT_TABLES.keys() - {"raw_deals"}:
        land_file(tmp_path, name, inputs.get(name, []))
    rng = Random(1)
    for file_index in range(8):
        # Use random names so that the files stay large after compression.
        ongoing_deals = [
            deal(f"{file_index}/{n}", name=rng.randbytes(2000).hex())
            for n in range(200)
        ]
        rows = [raw(record, status="ongoing") for record in ongoing_deals]
        for month in range(1, 10):
            rows.append(
                raw(deal(f"{file_index} of {month}"))
                | {"synced_at": parse_utc(f"2024-0{month}-01")}
            )
        land_file(tmp_path, "raw_deals", rows)

    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    partition_fractions = spy_on_payload_parsing(
        monkeypatch, deals, get_max_partition_fraction
    )
    jobs.sync_run(session, str(tmp_path))

    assert max(partition_fractions) < 0.4
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_load_keeps_only_ids_for_deal_products(spark, tmp_path):
    pages = make_run_pages(
        RUNS[0], users=[{"id": "u1"}], deal_products__p1=[deal("d1"), {}, deal("d2")]
    )
    input_dir = write_inputs(tmp_path, landed_pages=pages)
    pages_df = InputFolder(spark, input_dir).read(tables.LANDED_PAGES)
    with Scratch(spark) as scratch:
        [run] = read_runs(open_warehouse(spark, None), pages_df, RUNS[:1], scratch)
        payloads = dict(run.scan.records().select("id", "payload").collect())
    assert payloads == {"u1": '{"id":"u1"}', "d1": None, "d2": None}


def test_decimal_id_is_preserved_regardless_of_key_escaping_or_whitespace(
    spark, tmp_path
):
    bodies = ('[{"id" : 1.0}]', r'[{"\u0069d":2.0}]', r'[{"i\u0064":3.0}]')
    pages = [page("users", body, shard=shard) for shard, body in enumerate(bodies)]
    input_dir = write_inputs(tmp_path, landed_pages=pages)
    parsed_df = parse_pages(InputFolder(spark, input_dir).read(tables.LANDED_PAGES))
    assert sorted(row["id"] for row in collect_rows(parsed_df)) == [
        ["1.0"],
        ["2.0"],
        ["3.0"],
    ]


def test_worker_stopped_early_does_not_evaluate_deals_from_later_runs(
    spark, tmp_path, monkeypatch
):
    def fail_on_later_deals(df, **fields):
        payload = F.expr("if(id = 'later', raise_error('made-up fault'), payload)")
        return read_fields(df.withColumn("payload", payload), **fields)

    pages = [
        *make_run_pages(RUNS[0], deals__won=[deal("first")], pipelines=None),
        *make_run_pages(RUNS[1], deals__won=[deal("later")]),
    ]
    input_dir = write_inputs(tmp_path, landed_pages=pages)
    warehouse = open_warehouse(spark, None)
    monkeypatch.setattr(arrivals, "read_fields", fail_on_later_deals)
    worker = Worker(
        warehouse, should_stop=lambda: warehouse.is_written(tables.SYNC_LOG)
    )

    assert (
        len(worker.sync(InputFolder(spark, input_dir).read(tables.LANDED_PAGES))) == 1
    )
    assert index_by_id(collect_rows(warehouse.read(tables.RAW_DEALS))).keys() == {
        "first"
    }
