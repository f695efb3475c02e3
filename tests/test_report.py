"""Test the report's aggregation rules against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.sample_rows import (
    FREE,
    PAID,
    TRIAL,
    app,
    connection_row,
    create_df,
    week,
    write_tables,
)
from weektally import plans, quality
from weektally.plans.report import build_report, export_order, latest_report

OLD, NEW = week(0), week(1)

# Fields: app_id, app_name, app_code, week_end, tier, active, number of rows to generate.
FACTS = [
    (1, "Alpha", "A1", NEW, PAID, 1, 7),
    (1, "Alpha", "A1", NEW, FREE, 1, 2),
    (1, "Alpha", "A1", NEW, TRIAL, 1, 1),
    (1, "Alpha", "A1", NEW, "other", 1, 3),
    (1, "Alpha", "A1", OLD, PAID, 1, 4),
    (1, "Alpha", "A1", None, PAID, 1, 1),
    (2, "Beta", "B2", NEW, PAID, 1, 2),
    (2, "Beta", "B2", NEW, None, 1, 1),
    (3, "Gamma", "G3", NEW, TRIAL, 1, 9),
    (4, "Delta", "D4", NEW, FREE, 1, 1),
    (5, "Echo", "E5", NEW, PAID, 1, 1),
    (6, "Foxtrot", "F6", NEW, PAID, 0, 1),
    (7, "Golf", "G7", OLD, PAID, 1, 1),
    (8, "Hotel", "H8", NEW, PAID, None, 1),
    (9, "India", "I9", NEW, PAID, 1, 3),
    (None, "Juliet", "J0", NEW, PAID, 1, 1),
    (10, "Kilo", "K0", NEW, PAID, 1, 2),
    (11, "Kilo", "K0", NEW, FREE, 1, 2),
]
CONNECTIONS = [
    connection_row(1, app_id, week_end, tier, active, app_name=name, app_code=code)
    for app_id, name, code, week_end, tier, active, n_rows in FACTS
    for _ in range(n_rows)
]
TOKENS = [
    (1, "t1"),
    (2, "t2"),
    (3, "t3a"),
    (3, "t3b"),
    (4, "t4"),
    (4, "t4"),
    (6, "t6"),
    (7, "t7"),
]
TOKENS += [(8, "t8"), (9, None), (10, "tk"), (11, "tk"), (None, "tn")]
APPS = [app(*entry) for entry in TOKENS]

EXPECTED_REPORT_ROWS = [
    ("Hotel", "H8", "t8", None, None, 0, 0),
    ("Foxtrot", "F6", "t6", 0, 0, 0, 0),
    ("Alpha", "A1", "t1", 10, 7, 2, 1),
    ("Beta", "B2", "t2", 2, 2, 0, 0),
    ("Delta", "D4", "t4", 2, 0, 2, 0),
    ("India", "I9", None, 3, 3, 0, 0),
    ("Kilo", "K0", "tk", 4, 2, 2, 0),
    ("Gamma", "G3", "t3a", 9, 0, 0, 9),
    ("Gamma", "G3", "t3b", 9, 0, 0, 9),
]


def build_latest_report(spark, connections):
    return latest_report(
        create_df(spark, "connections", connections), create_df(spark, "apps", APPS)
    )


def test_totals_sort_lexicographically_by_default(spark):
    assert (
        build_latest_report(spark, CONNECTIONS).orderBy(export_order()).collect()
        == EXPECTED_REPORT_ROWS
    )


def test_numeric_sort_puts_two_digit_total_last(spark):
    expected = [
        *EXPECTED_REPORT_ROWS[:2],
        *EXPECTED_REPORT_ROWS[3:],
        EXPECTED_REPORT_ROWS[2],
    ]
    assert (
        build_latest_report(spark, CONNECTIONS)
        .orderBy(export_order(numeric=True))
        .collect()
        == expected
    )


def test_report_without_app_master_join_does_not_drop_or_duplicate_rows(
    spark, tmp_path
):
    result_df = plans.live_connections_no_token(
        spark, write_tables(tmp_path, connections=CONNECTIONS)
    )
    assert collect_sorted(result_df) == [
        (1, "Alpha", "A1", 10, 7, 2, 1),
        (2, "Beta", "B2", 2, 2, 0, 0),
        (3, "Delta", "D4", 1, 0, 1, 0),
        (4, "Echo", "E5", 1, 1, 0, 0),
        (5, "Foxtrot", "F6", 0, 0, 0, 0),
        (6, "Gamma", "G3", 9, 0, 0, 9),
        (7, "Hotel", "H8", None, None, 0, 0),
        (8, "India", "I9", 3, 3, 0, 0),
        (9, "Juliet", "J0", 1, 1, 0, 0),
        (10, "Kilo", "K0", 4, 2, 2, 0),
    ]


@pytest.mark.parametrize(
    "connections",
    [
        pytest.param(
            [*CONNECTIONS, connection_row(1, 1, week(2), "other")],
            id="newer other tier",
        ),
        pytest.param(
            [*CONNECTIONS, connection_row(1, 5, week(2))],
            id="newer unknown application",
        ),
        pytest.param([{**row, "week_end": None} for row in CONNECTIONS], id="no week"),
        pytest.param([], id="no rows"),
    ],
)
def test_latest_week_is_selected_before_filtering(spark, connections):
    assert build_latest_report(spark, connections).collect() == []


def test_report_supports_custom_tiers(spark):
    connections_df = create_df(spark, "connections", CONNECTIONS)
    apps_df = create_df(spark, "apps", APPS)
    report_df = build_report(connections_df, apps_df, tiers={"rest": "other"})
    assert [row.asDict() for row in report_df.collect()] == [
        {
            "app_name": "Alpha",
            "app_code": "A1",
            "app_token": "t1",
            "total": 3,
            "rest": 3,
        }
    ]


def test_sums_do_not_overflow_int32(spark):
    rows = [connection_row(app_id=4, active=2**31 - 1)] * 3
    assert build_latest_report(spark, rows).first().total == 6 * (2**31 - 1)


def test_detail_rows_sum_to_report_totals(spark, awkward_dir):
    grouped_details = plans.project_alias(spark, awkward_dir).groupBy(
        "app_name", "app_code", "app_token"
    )
    assert collect_sorted(grouped_details.sum()) == collect_sorted(
        plans.sort_by_name(spark, awkward_dir)
    )


def test_sort_by_name_matches_row_number_order(spark, awkward_dir, many_tasks):
    ordered_df = (
        plans.live_connections(spark, awkward_dir).orderBy("row_no").drop("row_no")
    )
    assert plans.sort_by_name(spark, awkward_dir).collect() == ordered_df.collect()


def test_reconciliation_matches_source_count_and_report_total(spark, awkward_dir):
    reconciliation_df = quality.report_reconciliation(spark, awkward_dir)
    assert reconciliation_df.agg(F.sum("n_rows"), F.sum("report_sum")).first() == (
        plans.scan_table(spark, awkward_dir).count(),
        plans.grouped_sum(spark, awkward_dir).agg(F.sum("total")).first()[0],
    )
