"""Tests for table writes, view publishing and scratch space."""

from collections import Counter
from random import Random
from types import SimpleNamespace

import pytest

from funnelhouse import jobs
from funnelhouse.errors import MissingSettingError
from funnelhouse.folders import HadoopPath
from funnelhouse.scratch import Scratch, get_checkpoint_dir
from funnelhouse.sources.tables import Table
from funnelhouse.sources.warehouse import Warehouse
from tests.building import create_dataframe

SAMPLE_TABLE = Table("things", "id string, value bigint")
PARTITIONED_SAMPLE_TABLE = Table(
    "things", SAMPLE_TABLE.schema, part="string(value div 10)"
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_sample_df(spark, values_by_id: dict):
    return create_dataframe(spark, SAMPLE_TABLE.schema, list(values_by_id.items()))


def get_relative_paths(warehouse, paths):
    return sorted(path.removeprefix(f"{warehouse.path}/things/") for path in paths)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert dict(warehouse.read(SAMPLE_TABLE).dtypes) == SAMPLE_TABLE.types
    assert warehouse.read(SAMPLE_TABLE).isEmpty() and not warehouse.is_written(
        SAMPLE_TABLE
    )


def test_reader_keeps_its_snapshot_after_upsert(spark, warehouse):
    warehouse.replace(SAMPLE_TABLE, make_sample_df(spark, {"a": 1, "b": 2}))
    snapshot_df = warehouse.read(SAMPLE_TABLE)
    warehouse.upsert(SAMPLE_TABLE, make_sample_df(spark, {"b": None, "c": 3}))

    assert dict(snapshot_df.collect()) == {"a": 1, "b": 2}
    assert dict(warehouse.read(SAMPLE_TABLE).collect()) == {"a": 1, "b": None, "c": 3}
    assert get_relative_paths(warehouse, warehouse.superseded_folders("things")) == [
        "00000001"
    ]


def test_uncommitted_write_is_not_visible(spark, warehouse, tmp_path):
    warehouse.replace(SAMPLE_TABLE, make_sample_df(spark, {"a": 1}))
    uncommitted_dir = tmp_path / "things" / "00000002"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("made-up half of a file")

    assert dict(warehouse.read(SAMPLE_TABLE).collect()) == {"a": 1}
    warehouse.append(SAMPLE_TABLE, make_sample_df(spark, {"b": 2}))
    assert dict(warehouse.read(SAMPLE_TABLE).collect()) == {"a": 1, "b": 2}


def test_all_read_methods_return_one_row_per_key_after_upsert(
    spark, warehouse, set_conf
):
    spark.sql("CREATE DATABASE IF NOT EXISTS derived")
    set_conf({"spark.funnelhouse.viewDatabase": "derived"})
    rng, expected = Random(1), {}
    for _ in range(4):
        batch = {key: rng.randrange(40) for key in rng.sample([*"abcde", None], 3)}
        warehouse.upsert(PARTITIONED_SAMPLE_TABLE, make_sample_df(spark, batch))
        expected |= batch
    for df in (
        warehouse.read(PARTITIONED_SAMPLE_TABLE),
        warehouse.read_published("things"),
        spark.table("things"),
        spark.newSession().table("derived.things"),
    ):
        assert Counter(map(tuple, df.collect())) == Counter(expected.items())


def test_upsert_keeps_untouched_partitions_and_cleanup_deletes_only_own_writes(
    spark, warehouse
):
    Warehouse(spark, warehouse.path).replace(
        PARTITIONED_SAMPLE_TABLE, make_sample_df(spark, {"a": 1, "b": 11})
    )
    warehouse.upsert(
        PARTITIONED_SAMPLE_TABLE, make_sample_df(spark, {"b": 21, "c": 31})
    )
    warehouse.upsert(PARTITIONED_SAMPLE_TABLE, make_sample_df(spark, {"b": 22}))
    warehouse.upsert(PARTITIONED_SAMPLE_TABLE, make_sample_df(spark, {"b": 23}))
    current = ["00000001/part=0", "00000002/part=3", "00000004/part=2"]
    superseded = ["00000001/part=1", "00000002/part=2", "00000003"]
    assert get_relative_paths(warehouse, warehouse.current_folders("things")) == current
    assert (
        get_relative_paths(warehouse, warehouse.superseded_folders("things"))
        == superseded
    )

    warehouse.free_superseded()
    assert (
        get_relative_paths(warehouse, warehouse.superseded_folders("things"))
        == superseded[:1]
    )
    assert dict(warehouse.read(PARTITIONED_SAMPLE_TABLE).collect()) == {
        "a": 1,
        "b": 23,
        "c": 31,
    }


def test_insert_absent_does_not_update_existing_rows(spark, warehouse):
    for batch in ({"a": 1}, {"a": 2, "b": 2}, {"b": 3}):
        warehouse.insert_absent(SAMPLE_TABLE, make_sample_df(spark, batch))
    assert len(warehouse.current_folders("things")) == 3
    warehouse.compact(SAMPLE_TABLE)
    assert len(warehouse.current_folders("things")) == 1
    assert sorted(map(tuple, warehouse.read(SAMPLE_TABLE).collect())) == [
        ("a", 1),
        ("b", 2),
    ]


def test_metrics_are_published_under_a_stable_name(spark, messy_folder):
    metrics_df = jobs.refresh_deal_metrics(spark, str(messy_folder))
    assert spark.table("deal_metrics").collect() == metrics_df.collect()


def test_other_sessions_read_latest_metrics_from_catalog(
    spark, set_conf, messy_folder, empty_folder
):
    spark.sql("CREATE DATABASE IF NOT EXISTS derived")
    set_conf({"spark.funnelhouse.viewDatabase": "derived"})
    reader_session = spark.newSession()
    for input_dir in (empty_folder, messy_folder):
        metrics_df = jobs.refresh_deal_metrics(spark, str(input_dir))
        assert (
            reader_session.table("derived.deal_metrics").collect()
            == metrics_df.collect()
        )


def test_reports_accept_warehouse_as_input_dir(spark, messy_folder, warehouse):
    fact_df = jobs.normalize_deals(spark, str(messy_folder), warehouse.path)
    [total] = (
        jobs.source_campaign_rollup(spark, warehouse.path)
        .where("level = 'total'")
        .collect()
    )
    assert total.deal_count == fact_df.count()


def test_failed_refresh_keeps_previous_view(spark, messy_folder, warehouse):
    def refresh_view(definition, name="deal_total"):
        return jobs.refresh_custom_view(
            spark, str(messy_folder), warehouse.path, name, definition
        )

    query = (
        "SELECT count(*) AS n FROM {deals} JOIN {pipelines} AS p ON p.id = pipeline_id"
    )
    [total] = refresh_view(query).collect()
    with pytest.raises(Exception, match="made-up fault"):
        refresh_view("SELECT string(raise_error('made-up fault')) AS n FROM {deals}")
    assert total.n > 0
    assert spark.table("deal_total").collect() == [total]
    assert warehouse.read_published("deal_total").collect() == [total]

    for name in ("deals", "../elsewhere"):
        with pytest.raises(ValueError):
            refresh_view("SELECT 1", name)


def test_scratch_space_removes_only_its_own_dir(spark):
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_dir(spark))
        assert scratch.store(spark.range(3)).count() == 3
    assert not HadoopPath(spark, scratch.path).exists()
    assert HadoopPath(spark, get_checkpoint_dir(spark)).exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_stub_session(master, **settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///x/"})
        )
        == "hdfs:///x"
    )
    assert get_checkpoint_dir(make_stub_session("local[2]"))
    with pytest.raises(MissingSettingError):
        get_checkpoint_dir(make_stub_session("yarn"))


def test_job_preserves_session_config(spark, messy_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    jobs.last_successful_run(session, str(messy_folder))
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize", None) is None
