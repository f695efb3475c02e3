"""Streaming tests: each step writes one file per input and restarts the job from persisted state."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted
from tests.sample_rows import (
    FREE,
    PAID,
    app,
    connection_row,
    export_file_row,
    create_df,
    write_landing_file,
    week,
)
from weektally.sources.tables import read_table
from weektally.streaming.deliveries import ExportPublisher, RunMonitor
from weektally.streaming.snapshots import (
    ConnectionStates,
    StreamDeduplicator,
    LiveReport,
)

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def feed(tmp_path):
    def run_job(job, **tables):
        for table in job.inputs:
            write_landing_file(tmp_path / "landing", table, tables.get(table, []))
        job.start(f"{tmp_path}/landing").awaitTermination()
        return job

    return run_job


def fail_before_commit(job):
    """Patch the job to fail after writing a batch but before Spark commits it to the checkpoint."""
    original_apply = job.apply

    def apply_and_fail(batch_df, load_id):
        original_apply(batch_df, load_id)
        raise RuntimeError("lost")

    job.apply = apply_and_fail
    return job


def test_live_report_tracks_latest_week(spark, tmp_path, feed):
    def ingest_and_get_totals(*rows):
        job = LiveReport(
            spark, f"{tmp_path}/state", create_df(spark, "apps", [app(1), app(1)])
        )
        return collect_sorted(
            feed(job, connections=list(rows)).report().select("total", "paid", "free")
        )

    assert ingest_and_get_totals(connection_row(week_end=None)) == []
    assert ingest_and_get_totals(
        connection_row(week_end=week(0)), connection_row(week_end=week(1))
    ) == [(2, 2, 0)]
    assert ingest_and_get_totals(connection_row(week_end=week(1), tier=FREE)) == [
        (4, 2, 2)
    ]
    assert ingest_and_get_totals(connection_row(week_end=week(0))) == [(4, 2, 2)]
    assert ingest_and_get_totals(connection_row(week_end=week(2), tier="other")) == []
    assert ingest_and_get_totals(connection_row(week_end=week(1))) == []
    assert ingest_and_get_totals(connection_row(week_end=week(2), active=None)) == [
        (None, None, 0)
    ]


def test_retried_batch_is_not_double_counted(spark, tmp_path, feed):
    def create_job():
        return LiveReport(spark, f"{tmp_path}/state", create_df(spark, "apps", [app()]))

    with pytest.raises(StreamingQueryException, match="lost"):
        feed(fail_before_commit(create_job()), connections=[connection_row()] * 3)
    assert (
        feed(create_job(), connections=[connection_row()]).report().first().total == 4
    )


def test_existing_state_without_checkpoint_raises(spark, tmp_path, feed):
    job = StreamDeduplicator(spark, f"{tmp_path}/state")
    job.apply(create_df(spark, "connections", [connection_row()]), "batch-0")
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        feed(job, connections=[connection_row(2)])


def test_rows_are_deduplicated_across_restarts(spark, tmp_path, feed):
    def ingest_and_count(*rows):
        return (
            feed(StreamDeduplicator(spark, f"{tmp_path}/state"), connections=list(rows))
            .rows()
            .count()
        )

    null_row = connection_row(None, None, None, None, None)
    assert ingest_and_count(connection_row(), connection_row(), null_row) == 2
    assert ingest_and_count(connection_row(week_end=week(200))) == 3
    assert (
        ingest_and_count(connection_row(app_name="renamed", loaded_at=NOON), null_row)
        == 3
    )
    assert (
        ingest_and_count(connection_row(active=0), connection_row(tier=PAID + " ")) == 5
    )


@pytest.mark.parametrize("copies", [1, 300_000])
def test_deduplication_prefers_stored_row_then_earliest_arrival(
    spark, tmp_path, copies
):
    def create_batch(*rows):
        return (
            spark.range(copies)
            .crossJoin(create_df(spark, "connections", list(rows)))
            .drop("id")
        )

    def create_row(name, account_id, hours):
        return connection_row(
            account_id, app_name=name, loaded_at=NOON + timedelta(hours=hours)
        )

    job = StreamDeduplicator(spark, str(tmp_path))
    job.apply(
        create_batch(create_row("stored", None, 1), create_row("other", 1, 1)), "0"
    )
    job.apply(
        create_batch(
            create_row("again", None, 0),
            create_row("later", 2, 3),
            create_row("earlier", 2, 2),
        ),
        "1",
    )
    deduplicated_rows = collect_sorted(job.rows().select("account_id", "app_name"))
    assert deduplicated_rows == [(None, "stored"), (1, "other"), (2, "earlier")]


def test_late_row_does_not_overwrite_newer_state(spark, tmp_path, feed):
    def ingest_and_get_states(*rows):
        job = feed(ConnectionStates(spark, f"{tmp_path}/state"), connections=list(rows))
        return collect_sorted(job.states().drop("account_id", "app_id"))

    initial_row = connection_row(week_end=week(2), loaded_at=NOON)
    assert ingest_and_get_states(initial_row, connection_row(account_id=None)) == [
        (week(2), week(2), PAID, 1)
    ]
    late_row = connection_row(
        week_end=week(1), tier=FREE, loaded_at=NOON + timedelta(days=90)
    )
    assert ingest_and_get_states(late_row) == [(week(1), week(2), PAID, 1)]
    corrected_row = connection_row(
        week_end=week(2), active=None, loaded_at=NOON + timedelta(hours=1)
    )
    assert ingest_and_get_states(corrected_row, initial_row) == [
        (week(1), week(2), PAID, None)
    ]


def test_publisher_retry_does_not_duplicate_files_or_receipts(spark, tmp_path, feed):
    def create_job():
        return ExportPublisher(spark, f"{tmp_path}/state", f"{tmp_path}/receiver")

    def read_published_files():
        return sorted(path.read_text() for path in tmp_path.glob("receiver/*/*"))

    non_export_file = {**export_file_row(), "path": "a/notes.txt"}
    with pytest.raises(StreamingQueryException, match="lost"):
        feed(
            fail_before_commit(create_job()),
            export_files=[export_file_row("a", 1, "one"), non_export_file],
        )
    assert read_published_files() == ["one"]
    receipts_df = feed(
        create_job(), export_files=[export_file_row("b", 1, "")]
    ).receipts()
    assert read_published_files() == ["", "one"]
    assert collect_sorted(receipts_df.select("n_bytes", "ok")) == [(0, True), (3, True)]


def test_alerts_are_raised_updated_and_resolved(spark, tmp_path, feed):
    def ingest_and_get_alerts(run_ids=(), attempts=()):
        run_rows = [{"run_id": run_id, "run_at": NOON} for run_id in run_ids]
        attempt_rows = [
            {
                "attempt_id": attempt_id,
                "run_id": run_id,
                "sent_at": NOON + timedelta(minutes=minutes),
                "http_status": status,
            }
            for attempt_id, run_id, minutes, status in attempts
        ]
        job = feed(
            RunMonitor(spark, f"{tmp_path}/state"),
            export_runs=run_rows,
            upload_attempts=attempt_rows,
        )
        return collect_sorted(
            job.alerts().select("run_id", "n_attempts", "last_status")
        )

    failed = (1, 1, 5, 503)
    out_of_order = (2, 3, 0, 200)
    assert ingest_and_get_alerts([1, 2], [failed, out_of_order]) == [
        (1, 1, 503),
        (2, 0, None),
    ]
    no_response = (3, 1, 6, None)
    past_deadline = (4, 2, 61, 200)
    assert ingest_and_get_alerts([3, 1], [failed, no_response, past_deadline]) == [
        (1, 2, None),
        (2, 0, None),
    ]
    assert ingest_and_get_alerts([], [(5, 1, 60, 204)]) == [(2, 0, None)]
    assert ingest_and_get_alerts([], [(6, 2, 1, 200), (7, 1, 30, 500)]) == []


def test_discovers_week_partitions_added_after_job_start(spark, tmp_path):
    (tmp_path / "landing/connections").mkdir(parents=True)
    job = ConnectionStates(spark, f"{tmp_path}/state")
    query = job.start(f"{tmp_path}/landing", every="200 milliseconds")
    try:
        df = create_df(
            spark,
            "connections",
            [connection_row(1, 2, week(0)), connection_row(1, 2, week(1))],
        )
        df.write.partitionBy("week_end").parquet(
            f"{tmp_path}/landing/connections", "append"
        )
        # Wait twice: the first call may return based on a file listing that began before the write.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.states()) == [(1, 2, week(0), week(1), PAID, 1)]
