import io
import os
from datetime import datetime
from pathlib import Path

import pytest

from tests.sample_rows import export_file_row, create_df
from weektally.delivery.publish import publish_backlog_batches, catch_up, publish

FILES = [
    export_file_row(folder, day, f"{folder}{day}")
    for folder in "ab"
    for day in range(1, 11)
]
NON_EXPORT_FILE = {
    "path": "a/notes.txt",
    "modified_at": datetime(2024, 1, 1),
    "body": "stray",
}


@pytest.fixture
def places(tmp_path) -> tuple[str, str]:
    return f"{tmp_path}/receiver", f"{tmp_path}/receipts"


def read_published_files(target_dir: str) -> list[str]:
    return sorted(
        path.read_text() for path in Path(target_dir).rglob("*") if path.is_file()
    )


def test_publish_is_idempotent(spark, places):
    files_df = create_df(spark, "export_files", [*FILES, NON_EXPORT_FILE])
    for _ in range(2):
        assert publish(files_df, *places).filter("ok").count() == len(FILES)
    assert read_published_files(places[0]) == sorted(file["body"] for file in FILES)


@pytest.mark.parametrize("waves_before_stop", [0, 1, 3])
def test_backlog_is_published_exactly_once_after_interruption(
    spark, places, waves_before_stop
):
    files_df = create_df(spark, "export_files", [*FILES, NON_EXPORT_FILE])
    statuses = [(0, 200), (0, 500), (1, 299), (2, 300), (3, None)]
    attempt_rows = [
        {"path": FILES[index]["path"], "http_status": status}
        for index, status in statuses
    ]
    attempts_df = create_df(spark, "upload_attempts", attempt_rows)

    batches = publish_backlog_batches(files_df, attempts_df, *places, waves=3)
    n_published = sum(next(batches).count() for _ in range(waves_before_stop))
    assert (
        catch_up(files_df, attempts_df, *places, waves=2).count()
        == len(FILES) - 2 - n_published
    )
    assert catch_up(files_df, attempts_df, *places, waves=1).count() == 0
    assert read_published_files(places[0]) == sorted(file["body"] for file in FILES[2:])
