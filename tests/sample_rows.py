"""Builders for input tables. All names, tokens and malformed files here are synthetic test data."""

import random
import uuid
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from weektally.model import TABLES

PAID = "QBO Sub"
FREE = "QBO Free"
TRIAL = "QBO Trial"
HEADER = "Application Name,Appid,Application Token,Total,Qbo Sub,Qbo Free,Qbo Trial"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    *("plain", "Plain", "plain ", " plain", "", " ", "NULL", "007", "#1", "tab\there"),
    *("a,b", 'say "hi"', '"', '""', '",', "back\\", '\\"', "x" * 1500),
    *(
        "l1\nl2",
        "l1\r\nl2",
        "l1\rl2",
        "\n",
        "end\n",
        'nul\x00"',
        "\u2028",
        "\ufeffmark",
    ),
    *("Zo\u00eb", "Zoe\u0308", "\uff3a", "\U0001f4d2"),
]


def week(number: int) -> date:
    """Return the date ``number`` weeks after the first Sunday of 2024."""
    return date(2024, 1, 7) + timedelta(weeks=number)


def connection_row(
    account_id=1, app_id=1, week_end=week(0), tier=PAID, active=1, **overrides
) -> dict:
    names = {"app_name": f"App {app_id}", "app_code": f"A{app_id}"}
    keys = {"account_id": account_id, "app_id": app_id, "week_end": week_end}
    return {**names, **keys, "tier": tier, "active": active, **overrides}


def app(app_id=1, app_token="t1", loaded_at=None) -> dict:
    return {"app_id": app_id, "app_token": app_token, "loaded_at": loaded_at}


def export_path(folder: str, exported_at: datetime) -> str:
    return f"{folder}/Appliveconnections-{exported_at:%d-%m-%Y-%H-%M-%S}.csv"


def export_file_row(
    folder="out", day=1, body="text", modified_at=datetime(2024, 2, 1)
) -> dict:
    path = export_path(folder, datetime(2024, 1, 1) + timedelta(days=day - 1))
    return {"path": path, "modified_at": modified_at, "body": body}


def arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def write_landing_file(landing_dir: Path, table: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in a streaming source's landing directory."""
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), landing_dir / table / f"{uuid.uuid4().hex}.parquet"
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many nulls, ties, duplicates, gaps and boundary values."""
    rng = random.Random(seed)
    runs = _runs(rng)
    files = _generate_files(rng, runs)
    tables = {
        "connections": _generate_connections(rng),
        "apps": _apps(rng),
        "export_runs": runs,
        "export_files": files,
        "upload_attempts": _generate_attempts(rng, runs, files),
    }
    return tables | {
        "delivered_reports": _generate_delivered_reports(
            rng, tables["connections"], tables["apps"]
        )
    }


def _generate_delivered_reports(
    rng: random.Random, connections: list[dict], apps: list[dict]
) -> list[dict]:
    """Generate report rows from single connections; counts are correct only for single-row keys."""
    tokens = {row["app_id"]: row["app_token"] for row in apps}
    rows = []
    for week_number, delay_days in ((9, 1), (10, 1), (24, 1), (24, 30)):
        run_at = datetime.combine(week(week_number) + timedelta(delay_days), time())
        source_rows = (
            row for row in connections if row["week_end"] in (week(week_number), None)
        )
        for row in (
            row for row in source_rows for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ):
            tiers = {"paid": PAID, "free": FREE, "trial": TRIAL}
            counts = {
                name: row["active"]
                for name, tier in tiers.items()
                if row["tier"] == tier
            }
            delivery = {
                "row_id": len(rows),
                "week_end": week(week_number),
                "run_at": run_at,
            }
            token = tokens.get(row["app_id"])
            rows.append(
                row | delivery | counts | {"total": row["active"], "app_token": token}
            )
    return rows


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _generate_connections(rng: random.Random) -> list[dict]:
    weeks = [week(number) for number in range(4, 26) if number != 9]
    weeks += [date(2024, 4, 3), date(2024, 4, 10), date(2024, 6, 26)]
    tiers = [PAID, FREE, TRIAL] * 5 + [
        PAID + " ",
        " qbo free",
        "QBO TR\u0130AL",
        "",
        "  ",
        "other",
    ]
    rows = []
    for _ in range(260):
        account_id = rng.choice(
            [-5, 0, rng.randrange(70), rng.randrange(70), rng.randrange(70)]
        )
        app_id = rng.choice([0, rng.randrange(-3, 40), rng.randrange(-3, 40)])
        names = [
            EDGE_CASE_TEXTS[(app_id + offset) % len(EDGE_CASE_TEXTS)]
            for offset in (0, 0, 1)
        ]
        first_week, last_week = rng.choice(weeks[:14]), rng.choice(
            [*weeks, *[week(25)] * 20]
        )
        for week_end in (
            week_end for week_end in weeks if first_week <= week_end <= last_week
        ):
            for _ in range(
                rng.choice([0, 1, 1, 1, 1, 2, 3]) * (3 if week_end == week(20) else 1)
            ):
                delay = timedelta(hours=rng.choice([24, 24, 47.99, 48, 72, 500]))
                row = connection_row(
                    account_id,
                    app_id,
                    week_end,
                    rng.choice(tiers),
                    None if app_id == 5 else rng.choice([1, 1, 1, 1, 1, 1, 0, 2, -1]),
                    app_name=rng.choice(names),
                    app_code=rng.choice(["", *[f"k{app_id // 2}"] * 9]),
                    connected_on=first_week - timedelta(days=rng.randrange(-9, 400)),
                    loaded_at=datetime.combine(week_end, time()) + delay,
                )
                rows += [_with_nulls(rng, row)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _apps(rng: random.Random) -> list[dict]:
    load_times = [
        datetime(2023, 1, 1),
        datetime(2024, 1, 1),
        datetime(2024, 4, 1),
        datetime(2024, 4, 2),
    ]
    load_times += [datetime(2024, 3, 31, 23, 59, 59, 999999), datetime(2024, 7, 9)]
    rows = []
    for app_id in range(-2, 48):
        tokens = [f"t{app_id}"] * 5 + [
            f"t{app_id} ",
            f"t{app_id + 1}",
            f"k{app_id}",
            "",
            None,
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            rows.append(
                _with_nulls(
                    rng, app(app_id, rng.choice(tokens), rng.choice(load_times))
                )
            )
    return rows


def _runs(rng: random.Random) -> list[dict]:
    folders = [
        "out",
        "out/",
        "Out",
        "a b/\u00e4",
        "../up",
        "/",
        "",
        " ",
        "_x/[*]%41",
        "d" * 300,
    ]
    timeouts = [
        "5",
        " -7\n",
        "+042",
        "2147483648",
        "-2147483648",
        "1.5",
        "\u00a03",
        "\x0b",
        "",
    ]
    # The first timestamp falls in New York's daylight saving time gap.
    run_times = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
    ]
    run_times += [
        datetime(2024, 1, 2, 13) + timedelta(days=5 * step) for step in range(14)
    ]
    return [
        {
            "run_id": run_id,
            "run_at": rng.choice(run_times)
            + timedelta(seconds=rng.choice([0, 0, 0.2, 0.999999])),
            "dsn": rng.choice(["DSN=made-up", "", " \t", "\u00a0", None]),
            "out_dir": rng.choice([*folders, None]),
            "timeout_text": rng.choice([*timeouts, None]),
            "upload_url": rng.choice(
                ["https://one.example", "https://two.example", "", None]
            ),
        }
        for run_id in rng.sample(range(1000), 200)
    ]


def generate_edge_case_csv(rng: random.Random) -> str:
    """Generate CSV content that is valid, reformatted or malformed."""
    records = [HEADER.split(",")]
    for total in sorted(str(rng.randrange(-2, 120)) for _ in range(rng.randrange(5))):
        name = rng.choice(EDGE_CASE_TEXTS)
        token = rng.choice(["t", ""])
        records.append([name, "007", token, total, total, "", "0"])
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        mutation = rng.randrange(7)
        row = rng.choice(records)
        if mutation == 0:
            column_order = rng.sample(range(len(records[0])), len(records[0]))
            records = [
                [record[index % len(record)] for index in column_order]
                for record in records
            ]
        elif mutation == 1:
            index = rng.choice([2, 2, 3])
            records = [record[:index] + record[index + 1 :] for record in records]
        elif mutation == 2:
            records = [
                [*map(str.upper, records[0]), "Total"],
                *([*r, "9"] for r in records[1:]),
            ]
        elif mutation == 3:
            row.append("extra")
        elif mutation == 4:
            row[-1] = rng.choice(
                ["1", " 4\t", "+5", "n/a", "1.0", "0\n", "9" * 10, "9" * 19]
            )
        elif mutation == 5:
            records[1:] = reversed(records[1:])
        else:
            records.append(rng.choice([row, ["", "", "", "", "", "", ""]]))

    def quote(field: str) -> str:
        skip_quoting = not set(field) & set('",\r\n') and rng.random() < 0.9
        return field if skip_quoting else '"{}"'.format(field.replace('"', '""'))

    line_ending = rng.choice(["\r\n", "\r\n", "\n", "\r\n\r\n"])
    body = rng.choice(["", "", "\ufeff", "\n"])
    body += "".join(",".join(map(quote, r)) + line_ending for r in records)
    offset = rng.randrange(len(body))
    misquoted_body = f'{body[:offset]}"{body[offset:]}'
    return rng.choice(
        [*[body] * 9, body.rstrip(), body[:offset], misquoted_body, "", "\r\n"]
    )


def _generate_files(rng: random.Random, runs: list[dict]) -> list[dict]:
    sampled_runs = (
        run for run in runs if run["out_dir"] is not None and rng.random() < 0.85
    )
    valid_path = export_path("out", datetime(2024, 2, 29))
    paths = {export_path(run["out_dir"], run["run_at"]) for run in sampled_runs} | {
        "out/"
    }
    paths |= {
        valid_path,
        valid_path[4:],
        valid_path + ".tmp",
        valid_path + "\n",
        valid_path.upper(),
        valid_path + "/x.csv",
    }
    paths |= {
        f"out/Appliveconnections-{timestamp}.csv"
        for timestamp in (
            "29-02-2023-10-00-00",
            "01-01-2024-24-00-00",
            "01-01-2024-10-00-60",
        )
    }
    duplicate_body = generate_edge_case_csv(rng)
    return [
        {
            "path": path,
            "modified_at": datetime(2024, 1, rng.randrange(1, 30)),
            "body": (
                duplicate_body if rng.random() < 0.25 else generate_edge_case_csv(rng)
            ),
        }
        for path in sorted(paths)
    ]


def _generate_attempts(
    rng: random.Random, runs: list[dict], files: list[dict]
) -> list[dict]:
    rows = []
    for attempt_id in rng.sample(range(5000), 330):
        run = rng.choice(runs)
        delay = timedelta(
            seconds=rng.choice([-1, 0, 60, 60, 3600, 3600.000001, 4_000_000])
        )
        row = {
            "attempt_id": attempt_id,
            "run_id": rng.choice([*[run["run_id"]] * 8, -1, None]),
            "path": rng.choice(
                [rng.choice(files)["path"], f"lost/{attempt_id % 9}.csv"]
            ),
            "sent_at": run["run_at"] + delay,
            "http_status": rng.choice([200, 299, 199, 300, 503, 503, None]),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows
