"""Tests for the command-line interface."""

import pytest

from funnelhouse import jobs
from funnelhouse.cli import BAD_SETTINGS, OK, RUN_FAILED, main
from funnelhouse.sources import tables
from funnelhouse.sources.seals import COMPLETION_MARKER
from funnelhouse.sources.warehouse import Warehouse
from tests.building import RUNS, land_file, page


@pytest.fixture
def landing(tmp_path):
    failed_run = [
        page("users", None, error="status 502"),
        page(COMPLETION_MARKER, {"page_count": 1}),
    ]
    land_file(tmp_path, "landed_pages", failed_run)
    return str(tmp_path / "landed_pages.parquet")


def test_missing_setting_exits_with_error(monkeypatch, capsys, landing):
    monkeypatch.delenv("FUNNELHOUSE_WAREHOUSE", raising=False)
    with pytest.raises(SystemExit) as exc_info:
        main(["sync", "--landing", landing])
    assert exc_info.value.code == BAD_SETTINGS
    assert "--warehouse" in capsys.readouterr().err


def test_exit_code_reports_failed_run(spark, monkeypatch, capsys, tmp_path, landing):
    monkeypatch.setenv("FUNNELHOUSE_WAREHOUSE", str(tmp_path / "out"))
    assert main(["sync", "--landing", landing]) == RUN_FAILED
    assert "status 502" in capsys.readouterr().out
    assert main(["sync", "--landing", landing]) == OK


@pytest.mark.parametrize("command", [["follow", "--once"], ["sync"]])
def test_run_without_completion_marker_is_deferred(
    spark, capsys, tmp_path, landing, command
):
    land_file(tmp_path, "landed_pages", [page("users", None, run_at=RUNS[1])])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for run_count, options in enumerate(([], ["--unsealed"]), 1):
        path_args = "--landing", landing, "--warehouse", warehouse.path
        assert main([*command, *options, *path_args]) == RUN_FAILED
        assert warehouse.read(tables.SYNC_LOG).count() == run_count

    assert main(["compact", "--warehouse", warehouse.path]) == OK
    assert main(["superseded", "--warehouse", warehouse.path]) == OK
    assert f"{warehouse.path}/sync_log/00000001" in capsys.readouterr().out.splitlines()


def test_list_and_run_commands(spark, capsys, messy_folder, tmp_path):
    assert main(["list"]) == OK
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)

    command = ["run", "last_successful_run", "--data", str(messy_folder)]
    assert main([*command, "--output", str(tmp_path / "result")]) == OK
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert main([*command, "--run-at", "2025-01-01"]) == BAD_SETTINGS
