"""Test queries on small tables of boundary values against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.sample_rows import FREE, PAID, TRIAL, app, connection_row, week, write_tables
from weektally.queries import QUERIES

W0, W1, W2, W3, W4, W5 = map(week, range(6))


def timestamp_at(days: float = 0, minutes: float = 0) -> datetime:
    """Return the timestamp at the given offset from 00:00 on ``W0`` (a Sunday)."""
    return datetime.combine(W0, time()) + timedelta(days=days, minutes=minutes)


def total(app_id: int, week_index: int, active: int) -> dict:
    return connection_row(1, app_id, week(week_index), active=active)


def run(run_id: int, run_at: datetime, **settings) -> dict:
    return {
        "run_id": run_id,
        "run_at": run_at,
        "out_dir": "a",
        "upload_url": "u",
        **settings,
    }


def attempt_rows(*attempts: tuple) -> list[dict]:
    """Build upload attempt rows from ``(run_id, sent_at, http_status[, path])`` tuples."""
    fields = ("run_id", "sent_at", "http_status", "path")
    return [
        {"attempt_id": n, "path": "p", **dict(zip(fields, values))}
        for n, values in enumerate(attempts)
    ]


def delivered_row(row_id: int, app_suffix: str, token: str | None, *counts) -> dict:
    keys = {
        "app_name": f"App {app_suffix}",
        "app_code": f"A{app_suffix}",
        "app_token": token,
    }
    sums = dict(zip(("total", "paid", "free", "trial"), counts))
    return {"row_id": row_id, "week_end": W0, "run_at": timestamp_at(1), **keys, **sums}


LIFECYCLE_TABLES = {
    "connections": [
        *(
            connection_row(1, 1, *args)
            for args in [(W0, TRIAL), (W1, PAID), (W1, FREE), (W3, PAID)]
        ),
        *(
            connection_row(2, 1, *args)
            for args in [(W0, FREE), (W1, FREE), (W2, None), (W3, PAID, 0)]
        ),
        *(connection_row(3, 1, week_end) for week_end in (W2, W3, W3)),
        connection_row(None, 1, W1),
    ]
}

# Maps each query name to its input tables and expected rows.
EXAMPLES = {
    "connection_spells": (
        LIFECYCLE_TABLES,
        [
            *((1, 1, W0, W1, 2, False), (1, 1, W3, W3, 1, True)),
            *((2, 1, W0, W2, 3, False), (3, 1, W2, W3, 2, True)),
        ],
    ),
    "connection_movements": (
        LIFECYCLE_TABLES,
        [(W1, 1, 2, 0, 0, 0), (W2, 1, 1, 1, 0, 1), (W3, 1, 1, 0, 1, 1)],
    ),
    "cohort_retention": (
        LIFECYCLE_TABLES,
        [
            *(
                (W0, 0, 2, 2, 1.0),
                (W0, 1, 2, 2, 1.0),
                (W0, 2, 2, 1, 0.5),
                (W0, 3, 2, 1, 0.5),
            ),
            *((W2, 0, 1, 1, 1.0), (W2, 1, 1, 1, 1.0)),
        ],
    ),
    "tier_transitions": (
        {
            "connections": [
                *LIFECYCLE_TABLES["connections"],
                connection_row(4, 1, W0, TRIAL),
            ]
        },
        [
            *((W1, "trial", "paid", 1, 0.5), (W1, "trial", "none", 1, 0.5)),
            *((W1, "free", "free", 1, 1.0), (W2, "paid", "none", 1, 1.0)),
            *((W2, "free", "other", 1, 1.0), (W2, "none", "paid", 1, 1.0)),
            *((W3, "none", "paid", 1, 1.0), (W3, "other", "none", 1, 1.0)),
            (W3, "paid", "paid", 1, 1.0),
        ],
    ),
    "tier_mix_projection": (
        LIFECYCLE_TABLES,
        [(1, n, 2 * 0.5**n, 0.0, 0.0) for n in range(1, 13)],
    ),
    "trial_conversion": (
        {
            "connections": [
                *(
                    connection_row(n, 1, week(w), TRIAL)
                    for n, w in [(1, 0), (2, 0), (3, 1), (4, 2)]
                ),
                *(
                    connection_row(n, 1, week(w))
                    for n, w in [(1, 8), (2, 9), (3, 1), (3, 2), (4, 3)]
                ),
            ]
        },
        [(1, 3, 2, 2 / 3, 31.5)],
    ),
    "week_over_week_change": (
        {
            "connections": [
                *(
                    total(app_id, 0, n)
                    for app_id, n in [(1, 4), (2, 4), (3, None), (5, 3)]
                ),
                *(
                    total(app_id, 1, n)
                    for app_id, n in [(1, 6), (2, 1), (3, 0), (4, 2)]
                ),
            ]
        },
        [
            *(
                (1, 4, 6, 2, 0.5, "up"),
                (2, 4, 1, -3, -0.75, "down"),
                (3, 0, 0, 0, None, "same"),
            ),
            *((4, 0, 2, 2, None, "new"), (5, 3, 0, -3, -1.0, "gone")),
        ],
    ),
    "app_total_anomalies": (
        {
            "connections": [
                total(app_id, week_index, n)
                for app_id, series in enumerate(
                    [
                        [20] * 5 + [30],
                        [19] * 5 + [29],
                        [4] * 5 + [13],
                        [10, 10, 10, 0, 99],
                    ]
                )
                for week_index, n in enumerate(series)
            ]
        },
        [(1, W5, 29, 19, "up"), (3, W5, 0, 10, "down")],
    ),
    "app_total_trend": (
        {
            "connections": [
                *(total(1, n, n + 1) for n in range(12)),
                *(total(2, n, 11 - n) for n in range(11)),
                *(total(app_id, -1, 500) for app_id in (1, 3)),
            ]
        },
        [(1, 1.0, 12.0, 16.0), (2, -1.0, 0.0, 0.0)],
    ),
    "weekly_tier_totals": (
        {
            "connections": [
                *(
                    connection_row(1, 1),
                    connection_row(1, 2, W0, FREE),
                    connection_row(2, 2, W0, FREE, 2),
                ),
                *(
                    connection_row(None, None, W0, FREE),
                    connection_row(1, 1, W1, TRIAL, None),
                ),
                connection_row(1, 1, W2, "other"),
            ]
        },
        [
            *(
                (W0, PAID, 1, 1, 1, 0.2),
                (W0, FREE, 4, 1, 1, 0.8),
                (W0, "all", 5, 2, 1, 1.0),
            ),
            *((W1, TRIAL, 0, 0, 0, None), (W1, "all", 0, 0, 0, None)),
        ],
    ),
    "top_apps_per_tier": (
        {
            "connections": [
                *(total(app_id, 0, 1) for app_id in range(1, 12)),
                *(total(11, 1, 10), total(12, 1, 9), total(1, 1, 0)),
            ]
        },
        [
            *((W0, PAID, n, n, 1, None) for n in range(1, 11)),
            *((W1, PAID, 1, 11, 10, 11), (W1, PAID, 2, 12, 9, None)),
        ],
    ),
    "app_master_audit": (
        {
            "connections": [total(app_id, 0, 2) for app_id in range(1, 7)],
            "apps": [*map(app, [2, 2, 3, 3, 4, 5, 9, 6, None], [*"abcc", "", *"sskk"])],
        },
        [
            *((1, "missing", 0, 0, 2, -2), (2, "several_tokens", 2, 2, 2, 2)),
            *((3, "repeated", 2, 1, 2, 2), (4, "no_token", 1, 0, 2, 0)),
            (5, "shared_token", 1, 1, 2, 0),
        ],
    ),
    "idle_apps": (
        {
            "connections": [
                *(connection_row(account_id, 2) for account_id in (1, 2, 2, None)),
                *(
                    connection_row(1, 1, W2),
                    connection_row(1, 2, W2, "other"),
                    total(3, 2, 2),
                ),
            ],
            "apps": [*map(app, [1, 2, 2, 3, None])],
        },
        [(2, W0, 14, 2), (3, None, None, 0)],
    ),
    "app_identity_groups": (
        {
            "connections": [
                connection_row(1, n, active=n - 1, app_code="X") for n in (2, 3)
            ],
            "apps": [*map(app, [1, 2, 2, 4, 5, 6], ["t", "t", "t", "", "", "X"])],
        },
        [
            (1, 1, 3, 3),
            (2, 1, 3, 3),
            (3, 1, 3, 3),
            (4, 4, 1, 0),
            (5, 5, 1, 0),
            (6, 6, 1, 0),
        ],
    ),
    "app_name_history": (
        {
            "connections": [
                connection_row(week_end=week_end, app_name=name)
                for week_end, names in [
                    (W0, "ba"),
                    (W1, [None]),
                    (W2, "a"),
                    (W3, "bab"),
                    (W4, "a"),
                ]
                for name in names
            ]
        },
        [(1, 1, "a", W0, W3, 2), (1, 2, "b", W3, W4, 1), (1, 3, "a", W4, None, 1)],
    ),
    "weekly_totals_token_as_of": (
        {
            "connections": [total(1, week_index, 1) for week_index in range(3)],
            "apps": [
                app(1, "old", timestamp_at(2)),
                app(1, "new", timestamp_at(16, -1)),
                app(1, "a", timestamp_at(16, -1)),
            ],
        },
        [(W0, 1, None, False, 1), (W1, 1, "old", True, 1), (W2, 1, "new", True, 1)],
    ),
    "live_connections_corrected": (
        {
            "connections": [
                *(
                    connection_row(1),
                    connection_row(1, tier=" qbo FREE ", loaded_at=timestamp_at(1)),
                ),
                *(
                    connection_row(2),
                    connection_row(2, active=0),
                    connection_row(2, tier=FREE),
                ),
                *(
                    connection_row(3, loaded_at=timestamp_at(1)),
                    connection_row(3, active=0, loaded_at=timestamp_at(2)),
                ),
                connection_row(1, 2),
            ],
            "apps": [
                app(1, "t", timestamp_at(0)),
                app(1, "t", timestamp_at(0)),
                app(1, "", timestamp_at(1)),
            ],
        },
        [(1, "t", 2, 1, 1, 0), (2, None, 1, 1, 0, 0)],
    ),
    "late_row_restatement": (
        {
            "connections": [
                *(
                    connection_row(loaded_at=arrival)
                    for arrival in (None, timestamp_at(2, -1), timestamp_at(2))
                ),
                *(
                    connection_row(active=None, loaded_at=timestamp_at(5)),
                    connection_row(1, 2, loaded_at=timestamp_at(1)),
                ),
            ]
        },
        [(W0, 1, 2, 3, 2, 5)],
    ),
    "snapshot_arrival": (
        {
            "connections": [
                connection_row(loaded_at=t)
                for t in (
                    timestamp_at(1),
                    timestamp_at(1),
                    timestamp_at(2, -1),
                    timestamp_at(3),
                    None,
                )
            ]
        },
        [(W0, 1, 3, 0.75), (W0, 3, 1, 1.0)],
    ),
    "account_tier_conflicts": (
        {
            "connections": [
                *(connection_row(1, 1), connection_row(1, 2, tier=FREE)),
                *(
                    connection_row(2, 1),
                    connection_row(2, 2, W0, FREE, 0),
                    connection_row(2, 3, W0, "other"),
                ),
            ]
        },
        [(W0, 1, 2, 1, 1, 0)],
    ),
    "missed_export_weeks": (
        {
            "export_runs": [
                run(1, timestamp_at(1, -1)),
                run(2, timestamp_at(8)),
                run(3, timestamp_at(14)),
            ],
            "upload_attempts": attempt_rows(
                (1, timestamp_at(40), 299),
                (2, timestamp_at(8), 300),
                (None, timestamp_at(8), 200),
            ),
        },
        [("a", W1, 0), ("a", W2, 2)],
    ),
    "stale_deliveries": (
        {
            "export_files": [
                {"path": path, "modified_at": timestamp_at(1), "body": ""}
                for path in "pqr"
            ],
            "upload_attempts": attempt_rows(
                (1, timestamp_at(0), 200),
                (1, timestamp_at(2), 500),
                (1, timestamp_at(1), 200, "q"),
            ),
        },
        [("p", timestamp_at(1), timestamp_at(0))],
    ),
    "setting_changes": (
        {
            "export_runs": [
                run(3, timestamp_at(0), dsn=None, timeout_text="5"),
                run(1, timestamp_at(7), dsn=" ", timeout_text=""),
                run(2, timestamp_at(7), dsn="d", timeout_text="", upload_url="v"),
            ]
        },
        [
            ("a", 1, timestamp_at(7), 3, "timeout_text", "cleared"),
            ("a", 2, timestamp_at(7), 1, "dsn", "filled"),
            ("a", 2, timestamp_at(7), 1, "upload_url", "replaced"),
        ],
    ),
    "receiver_reliability": (
        {
            "export_runs": [run(run_id, timestamp_at(0)) for run_id in range(4)],
            "upload_attempts": attempt_rows(
                (0, timestamp_at(0, 1), 200),
                (1, timestamp_at(0, 1), None),
                (1, timestamp_at(0, 3), 204),
                (2, timestamp_at(0, 9), 199),
            ),
        },
        [("u", W0, 4, 1, 1, 1, 1, 180)],
    ),
    # The first four failures are below the outage threshold. Three outages follow: one within a
    # single hour, one spanning two hours that each also contain a success, and one still ongoing.
    # A successful upload to another receiver does not end an outage.
    "receiver_outages": (
        {
            "export_runs": [
                run(1, timestamp_at(0)),
                run(2, timestamp_at(0), upload_url="v"),
            ],
            "upload_attempts": attempt_rows(
                *(
                    (1, timestamp_at(0, n), 200 if n in (0, 5, 11, 119) else 503)
                    for n in range(125)
                ),
                (2, timestamp_at(0, 60), 200),
            )
            * 2,
        },
        [
            ("u", timestamp_at(0, 6), timestamp_at(0, 10), timestamp_at(0, 11), 5),
            ("u", timestamp_at(0, 12), timestamp_at(0, 118), timestamp_at(0, 119), 107),
            ("u", timestamp_at(0, 120), timestamp_at(0, 124), None, 5),
        ],
    ),
    "delivered_report_audit": (
        {
            "connections": [
                *(
                    connection_row(1, 1, loaded_at=timestamp_at(1)),
                    connection_row(2, 1, loaded_at=timestamp_at(1, 1)),
                ),
                *(
                    connection_row(1, 2),
                    connection_row(1, 3, active=None),
                    connection_row(1, 4),
                ),
            ],
            "apps": [
                app(1, ""),
                app(1, "", timestamp_at(2)),
                app(2),
                app(3),
                app(4, "t1", timestamp_at(2)),
            ],
            "delivered_reports": [
                *(
                    delivered_row(0, "1", None, 1, 1),
                    delivered_row(1, "2", "t1", 1, 0, 1, 0),
                ),
                *(delivered_row(2, "4", "t1", 1, 1), delivered_row(3, "4", "t1", 1, 1)),
            ],
        },
        [
            (W0, timestamp_at(1), "App 2", "A2", "t1", "wrong_counts", 1, 1),
            (W0, timestamp_at(1), "App 3", "A3", "t1", "missing", None, 0),
            (W0, timestamp_at(1), "App 4", "A4", "t1", "unexpected", 2, None),
        ],
    ),
    "report_changes_export": (
        {
            "connections": [connection_row(1, app_id, W2) for app_id in (1, 2, 3)],
            "apps": [app(1, ""), app(2), app(3)],
            "delivered_reports": [
                *(
                    delivered_row(0, "1", None, 1, 1, 0, 0),
                    delivered_row(1, "4", "t1", 1, 1, 0, 0),
                ),
                *(
                    delivered_row(2, "2", "t1", 1, 1, 0, 0),
                    delivered_row(3, "2", "t1", 1, 1, 0, 0),
                ),
                delivered_row(4, "3", "t1", 1, 1, 0, 0) | {"run_at": timestamp_at(0)},
            ],
        },
        [
            ("App 2", "A2", "t1", 1, 1, 0, 0, "changed"),
            ("App 3", "A3", "t1", 1, 1, 0, 0, "added"),
            ("App 4", "A4", "t1", None, None, None, None, "removed"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield futures by query name, running four at a time since one leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> list:
        return QUERIES[name](spark, data_dir).collect()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            run_query, name, write_tables(tmp_path_factory.mktemp(name), **tables)
        )
        for name, (tables, _) in EXAMPLES.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
