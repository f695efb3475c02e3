"""Tests for the CLI and the settings file. URLs and credentials are dummy values."""

import pytest

from tests.sample_rows import (
    HEADER,
    app,
    connection_row,
    export_file_row,
    write_landing_file,
    week,
    write_tables,
)
from weektally.archive.ingest import ExportHistory
from weektally.cli import main
from weektally.model import TABLES
from weektally.queries import QUERIES
from weektally.settings import build_export_job, load_settings
from weektally.sources.tables import read_table
from weektally.streaming.snapshots import ConnectionStates
from weektally.trends.history import ReportHistory

BODY = f"{HEADER}\r\nApp 1,A1,t1,1,1,0,0\r\n"

CONFIG = """
source = "jdbc:postgresql://warehouse.example/reports"
out_dir = "exports"
timeout_seconds = 600
target = "https://receiver.example/in"

[warehouse]
readers = 2
properties = { password = "${MADE_UP_SECRET}" }

[receiver.headers]
Authorization = "Bearer ${MADE_UP_SECRET}"
"""


@pytest.fixture
def tables(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        connections=[connection_row()],
        apps=[app()],
        export_files=[export_file_row(body=BODY)],
    )


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_loads_settings_from_file_environment_and_overrides(tmp_path, monkeypatch):
    path = tmp_path / "job.toml"
    path.write_text(CONFIG)
    with pytest.raises(ValueError, match="MADE_UP_SECRET"):
        load_settings(str(path))
    monkeypatch.setenv("MADE_UP_SECRET", "made-up")
    job = build_export_job(load_settings(str(path), timeout_seconds=0, out_dir=None))
    assert (job.out_dir, job.timeout_seconds) == ("exports", 0)
    assert (job.source.readers, job.source.options()["password"]) == (2, "made-up")
    assert job.target.headers == {"Authorization": "Bearer made-up"}


def test_reports_missing_setting():
    with pytest.raises(SystemExit, match="target is missing"):
        run("export", "--source", "tables", "--out-dir", "exports")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ('sorce = "tables"', "no setting called sorce"),
        ('timeout_seconds = "1e3"', "whole number"),
    ],
)
def test_reports_invalid_setting(tmp_path, line, message):
    (tmp_path / "job.toml").write_text(line)
    with pytest.raises(SystemExit, match=message):
        run("export", "--config", tmp_path / "job.toml")


def test_export_delivers_csv_to_target(tables, tmp_path):
    path_args = (
        "--source",
        tables,
        "--out-dir",
        tmp_path / "out",
        "--target",
        tmp_path / "in",
    )
    run("export", *path_args, "--timeout", 60, "--run-at", "2024-02-04T14:05:09")
    delivered_path = tmp_path / "in/Appliveconnections-04-02-2024-14-05-09.csv"
    assert delivered_path.read_bytes().decode() == BODY


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (["backfill"], f"week_end={week(0)}/*.csv"),
        (["export-details"], "*.csv/*.csv"),
        (["export-changes"], "*-changes-*.csv/*.csv"),
        (["clean"], "checked.parquet/zone=clean/*/*.parquet"),
        (["query", "idle_apps"], "idle_apps.parquet/*.parquet"),
    ],
)
def test_commands_write_to_output_directory(tables, tmp_path, command, written):
    run(
        *command,
        tables,
        *(["--out-dir"] if command[0] == "query" else []),
        tmp_path / "out",
    )
    assert list((tmp_path / "out").glob(written))


def test_incremental_commands_persist_tables(spark, tables, tmp_path):
    run("ingest", tables, tmp_path / "archive")
    assert ExportHistory(spark, f"{tmp_path}/archive").rows().count() == 1
    load_path = f"{tables}/connections.parquet"
    run(
        "apply-load",
        load_path,
        tmp_path / "history",
        "--into",
        "history",
        "--number",
        1,
    )
    assert ReportHistory(spark, f"{tmp_path}/history").totals().count() == 1
    write_landing_file(tmp_path / "landing", "connections", [connection_row()])
    run("follow", tmp_path / "landing", tmp_path / "states", "--job", "states")
    assert ConnectionStates(spark, f"{tmp_path}/states").states().count() == 1


def test_check_fails_unless_latest_snapshot_is_ready(tables, tmp_path, capsys):
    run("check", tables)
    assert str(week(0)) in capsys.readouterr().out
    partial_load_rows = [
        connection_row(1),
        connection_row(2),
        connection_row(1, week_end=week(1)),
    ]
    with pytest.raises(SystemExit, match=f"{week(1)} is not ready"):
        run("check", write_tables(tmp_path / "half", connections=partial_load_rows))
    with pytest.raises(SystemExit, match="no snapshot"):
        run("check", write_tables(tmp_path / "none"))


def test_index_files_builds_table_from_output_directories(spark, tables, tmp_path):
    root = tmp_path / "out dir"
    path_args = (
        "--source",
        tables,
        "--out-dir",
        root / "new",
        "--target",
        tmp_path / "in",
    )
    run("export", *path_args, "--run-at", "2024-02-04T14:05:09")
    (root / "\u00e4 1%+").mkdir()
    (root / "\u00e4 1%+/latin.csv").write_bytes(b"Zo\xeb")
    run("index-files", f"{root}/", tmp_path / "indexed")
    files_df = read_table(spark, f"{tmp_path}/indexed", "export_files")
    assert files_df.dtypes == [*TABLES["export_files"].items(), ("piece_of", "string")]
    assert dict(files_df.selectExpr("path", "binary(body)").collect()) == {
        f"{root}/new/Appliveconnections-04-02-2024-14-05-09.csv": BODY.encode(),
        f"{root}/\u00e4 1%+/latin.csv": b"Zo\xeb",
    }


def test_publishing_fails_until_every_file_is_delivered(tables, tmp_path):
    (tmp_path / "blocked").write_text("not a folder")
    with pytest.raises(SystemExit, match="1 file"):
        run("publish", tables, tmp_path / "blocked", tmp_path / "receipts")
    run("publish", tables, tmp_path / "in", tmp_path / "receipts", "--backlog")
    assert len(list(tmp_path.glob("in/*/*.csv"))) == 1


def test_list_prints_every_query_with_description(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
