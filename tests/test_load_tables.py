from datetime import datetime
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.sample_rows import FREE, app, connection_row, create_df, week
from weektally.master.tokens import TokenTable
from weektally.sinks.load_table import MAX_FOLDERS, LoadTable
from weektally.storage import Folder
from weektally.trends.history import ReportHistory

SCHEMA = "key int, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def table(spark, tmp_path) -> LoadTable:
    table = LoadTable(spark, str(tmp_path), SCHEMA, F.col("key"), add_up)
    table.add("first", spark.createDataFrame([(1, 10), (2, 20), (None, 5)], SCHEMA))
    return table


def test_load_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["2"]).inputFiles()
    for _ in range(2):
        table.add(
            "the-second", spark.createDataFrame([(1, 1), (None, 1), (3, 1)], SCHEMA)
        )
    assert collect_sorted(table.read()) == [(None, 6), (1, 11), (2, 20), (3, 1)]
    assert table.read(["2"]).inputFiles() == unaffected_files
    assert table.loads() == ["first", "the-second"]
    replaced_partitions = {"part=1", "part=__HIVE_DEFAULT_PARTITION__"}
    assert {Path(path).name for path in table.unused_paths()} == replaced_partitions


def test_small_updates_to_large_partition_are_compacted_at_folder_limit(
    spark, tmp_path
):
    table = LoadTable(spark, str(tmp_path), SCHEMA, F.lit(0), add_up)
    table.add(
        "large", spark.range(200_000).selectExpr("int(id) AS key", "id AS amount")
    )
    base_files = set(table.read().inputFiles())
    update_df = spark.range(1).selectExpr("0 AS key", "1L AS amount")
    table.add("1", update_df)
    assert base_files < set(table.read().inputFiles())
    assert collect_sorted(table.read().filter("key < 2")) == [(0, 1), (1, 1)]
    for load_id in range(2, MAX_FOLDERS):
        table.add(str(load_id), update_df)
    assert base_files.isdisjoint(table.read().inputFiles())
    assert collect_sorted(table.read().filter("key < 2")) == [
        (0, MAX_FOLDERS - 1),
        (1, 1),
    ]


def test_load_that_fails_before_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    update_df = spark.createDataFrame([(1, 1)], SCHEMA)
    original_rows = collect_sorted(table.read())

    def failing_rename(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "rename", failing_rename)
        table.add("second", update_df)
    assert collect_sorted(table.read()) == original_rows
    table.add("second", update_df)
    assert collect_sorted(table.read(["1"])) == [(1, 11)]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    keys_df = spark.createDataFrame([(1,), (2,)], "key int")
    table.replace("second", keys_df, spark.createDataFrame([(2, 7), (2, 8)], SCHEMA))
    assert collect_sorted(table.read()) == [(None, 5), (2, 7), (2, 8)]
    assert collect_sorted(snapshot_df) == [(None, 5), (1, 10), (2, 20)]


def test_late_rows_are_merged_into_their_week(spark, tmp_path):
    loads = {
        1: [
            connection_row(app_name=None, active=None),
            connection_row(app_id=2, active=None),
        ],
        2: [connection_row(app_name=None, tier=FREE), connection_row(week_end=week(1))],
    }
    for load_id in (1, 2, 2, 1):
        ReportHistory(spark, str(tmp_path)).apply(
            load_id, create_df(spark, "connections", loads[load_id])
        )
    assert collect_sorted(ReportHistory(spark, str(tmp_path)).totals()) == [
        (week(0), None, "A1", 1, 0, 1, 0, 1, 2),
        (week(0), "App 2", "A2", None, None, 0, 0, 1, 1),
        (week(1), "App 1", "A1", 1, 1, 0, 0, 2, 2),
    ]


@pytest.mark.parametrize("order", list(permutations([1, 2])))
def test_latest_token_is_kept_regardless_of_load_order(spark, tmp_path, order):
    old_ts = datetime(2023, 1, 1)
    new_ts = datetime(2024, 1, 1)
    loads = {
        1: [app(1, "z", old_ts), app(2, "a", old_ts), app(3, "z"), app(None, "lost")],
        2: [
            app(1, " a", new_ts),
            app(2, "b", old_ts),
            app(3, "a", old_ts),
            app(2, "", new_ts),
            app(4, None),
        ],
    }
    table = TokenTable(spark, str(tmp_path))
    for load_id in order * 2:
        table.apply(load_id, create_df(spark, "apps", loads[load_id]))
    assert collect_sorted(table.tokens()) == [
        (1, " a", new_ts, 1),
        (2, "b", old_ts, 1),
        (3, "a", old_ts, 1),
    ]
    rejected_rows = [(None, "lost", None, 1), (2, "", new_ts, 2), (4, None, None, 2)]
    assert collect_sorted(table.quarantine()) == rejected_rows


def test_load_avoids_listing_commits_and_allows_glob_characters_in_path(
    spark, tmp_path, monkeypatch
):
    table = LoadTable(spark, f"{tmp_path}/st[1]{{a}}*", SCHEMA, F.lit(0))
    df = spark.range(1).selectExpr("0 AS key", "id AS amount")
    listed_uris = []
    original_names = Folder.names
    table.add("0", df)
    monkeypatch.setattr(
        Folder,
        "names",
        lambda f, *args: listed_uris.append(f.uri) or original_names(f, *args),
    )
    for load_id in "12034":
        table.add(load_id, df)
    assert (table.loads(), table.read().count()) == (list("01234"), 5)
    assert all("/data/" in uri for uri in listed_uris)
