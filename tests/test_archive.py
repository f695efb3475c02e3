"""Compare the archive jobs with a pure-Python reference implementation.

The malformed files are synthetic test data.
"""

import random
import re
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_sorted
from tests.sample_rows import (
    HEADER,
    generate_edge_case_csv,
    export_file_row,
    create_df,
    write_tables,
)
from weektally.archive import archive_changes, archive_ingest, archive_validation
from weektally.archive.catalog import catalog_files
from weektally.archive.ingest import ExportHistory

HEADER_COLUMNS = HEADER.split(",")
NAME = "Appliveconnections-%d-%m-%Y-%H-%M-%S.csv"


def reference_parse_csv(body: str) -> list[list[str]] | None:
    records = []
    fields = []
    field = ""
    state = "start"
    text = body.removeprefix("\ufeff")
    for index, char in enumerate(text + "\n"):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"':
            if state == "plain":
                return None
            state, field = "quoted", field + '"' * (state == "closed")
        elif char == "\r":
            if text[index + 1 : index + 2] != "\n":
                return None
        elif char in ",\n":
            if char == "," or fields or state != "start":
                fields.append(field)
            if char == "\n" and fields:
                records.append(fields)
                fields = []
            state, field = "start", ""
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + char
    return None if state == "quoted" else records


def expected_status(records: list[list[str]] | None) -> str:
    if not records:
        return "bad_quoting" if records is None else "empty"
    header, *rows = records
    if header != HEADER_COLUMNS:
        return "bad_header"
    if not rows:
        return "no_rows"
    if any(len(row) != 7 for row in rows):
        return "ragged"
    if not all(
        re.fullmatch("(-?[0-9]{1,18})?", count) for row in rows for count in row[3:]
    ):
        return "bad_count"
    if any(
        int(row[3] or 0) != sum(int(count or 0) for count in row[4:]) for row in rows
    ):
        return "bad_total"
    return "bad_order" if any(b[3] < a[3] for a, b in zip(rows, rows[1:])) else "ok"


def expected_count(text: str) -> int:
    valid = (
        re.fullmatch(r"[\t-\r ]*[+-]?[0-9]+[\t-\r ]*", text)
        and -(2**31) <= int(text) < 2**31
    )
    return int(text) if valid else 0


def expected_history(path: str, body: str) -> list[tuple] | None:
    """Return the expected history rows, or None if the file is not a parseable export."""
    filename = path.rpartition("/")[2]
    try:
        exported_at = datetime.strptime(filename, NAME)
    except ValueError:
        return None
    header, *rows = reference_parse_csv(body) or [[]]
    columns = [column.encode().lower().decode() for column in header]
    missing = {column.lower() for column in HEADER_COLUMNS} - {
        "application token",
        *columns,
    }
    if (
        exported_at.strftime(NAME) != filename
        or missing
        or any(len(row) != len(header) for row in rows)
    ):
        return None
    history = []
    for row_number, row in enumerate(rows, start=1):
        values = [
            row[columns.index(c.lower())] if c.lower() in columns else ""
            for c in HEADER_COLUMNS
        ]
        text_values = (value or None for value in values[:3])
        history.append(
            (
                path,
                row_number,
                exported_at,
                *text_values,
                *map(expected_count, values[3:]),
            )
        )
    return history


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    files = [
        export_file_row(f"f{day % 3}", day, generate_edge_case_csv(rng))
        for day in range(1500)
    ]
    return write_tables(tmp_path_factory.mktemp("damaged"), export_files=files)


@pytest.fixture(params=["damaged_dir", "awkward_dir", "medium_dir"])
def archive(request) -> tuple[str, dict[str, str]]:
    data_dir = request.getfixturevalue(request.param)
    files = pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()
    return data_dir, {file["path"]: file["body"] for file in files}


def test_backup_file_is_not_treated_as_previous_export(spark):
    export_file = export_file_row()
    files_df = create_df(
        spark,
        "export_files",
        [export_file, {**export_file, "path": f"{export_file['path']}.bak"}],
    )
    catalog_df = catalog_files(files_df).select("recency", "unchanged")
    assert collect_sorted(catalog_df) == [(None, None), (1, False)]


def test_validation_matches_reference(spark, archive):
    data_dir, bodies = archive
    parsed = {
        path: reference_parse_csv(bodies[path])
        for path in bodies
        if path.endswith(".csv")
    }
    expected = [
        (path, expected_status(records), len(records) - 1 if records else None)
        for path, records in parsed.items()
    ]
    assert_same_rows(archive_validation(spark, data_dir).collect(), expected)


def test_malformed_dataset_covers_every_status(spark, damaged_dir):
    assert (
        archive_validation(spark, damaged_dir).select("status").distinct().count() == 9
    )


def test_ingest_matches_reference(spark, archive):
    data_dir, bodies = archive
    expected = [
        row
        for path, body in bodies.items()
        for row in expected_history(path, body) or []
    ]
    assert_same_rows(archive_ingest(spark, data_dir).collect(), expected)


def test_changes_match_reference(spark, archive):
    data_dir, bodies = archive
    exports = []
    for path, body in bodies.items():
        if (rows := expected_history(path, body)) is not None:
            source, _, filename = path.rpartition("/")
            codes, total = {row[4] for row in rows}, sum(row[6] for row in rows)
            exports.append(
                (source, datetime.strptime(filename, NAME), path, codes, total)
            )
    exports.sort()
    expected = [
        (
            path,
            prev_path,
            len(curr_codes & prev_codes),
            len(curr_codes - prev_codes),
            len(prev_codes - curr_codes),
            total - prev_total,
        )
        for (prev_source, _, prev_path, prev_codes, prev_total), (
            source,
            _,
            path,
            curr_codes,
            total,
        ) in pairwise(exports)
        if source == prev_source
    ]
    assert expected
    assert_same_rows(archive_changes(spark, data_dir).collect(), expected)


def test_ingest_is_idempotent_and_upserts_by_file(spark, tmp_path):
    def build_csv(*names: str) -> str:
        return HEADER + "".join(f"\r\n{name},c,t,1,1,0,0" for name in names)

    def ingest(*files: dict) -> tuple[list, list]:
        history = ExportHistory(spark, str(tmp_path))
        history.ingest(create_df(spark, "export_files", list(files)))
        names = sorted(row.app_name for row in history.rows().collect())
        return names, collect_sorted(history.quarantine().select("reason", "body"))

    malformed = {
        "bad_quoting": '"a',
        "empty": "",
        "missing_column": "Total",
        "ragged": build_csv("a,b"),
    }
    files = [
        export_file_row("a", 1, build_csv("x", "x")),
        export_file_row("a", 40, build_csv("y")),
    ]
    files += [export_file_row(reason, 1, text) for reason, text in malformed.items()]
    assert (
        ingest(*files) == ingest(*files) == (["x", "x", "y"], sorted(malformed.items()))
    )

    modified_at = datetime(2024, 3, 1)
    changed_files = [export_file_row("a", 1, build_csv("z"), modified_at)]
    changed_files.append(export_file_row("empty", 1, build_csv("mended"), modified_at))
    del malformed["empty"]
    assert ingest(*changed_files) == (["mended", "y", "z"], sorted(malformed.items()))
