"""Session defaults, shared scratch space and Spark job timeouts."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from weektally.storage import Folder, escape_glob

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("weektally").config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    The path comes from ``spark.checkpoint.dir``. It may be unset only in local mode, which falls
    back to a temporary directory that is deleted at process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weektally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for persistent output, without creating it."""
    return f"{shared_folder(spark)}/weektally/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory in shared storage that is deleted when the application exits."""
    return Folder(spark, f"{shared_folder(spark)}/weektally").new_scratch()


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a directory in shared storage that is deleted when the ``with`` block exits."""
    return Folder(spark, f"{shared_folder(spark)}/weektally").brief_scratch()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Intended for the side of a join that is usually small.

    This gives the planner an accurate size. Spark broadcasts the table if it is under the session's
    broadcast threshold, without shuffling the other side, and otherwise uses a shuffle join.
    """
    return _written(rows, f"{scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stage`` function for intermediate tables that are deleted when the block exits."""
    with temporary_folder(spark) as staging_dir:
        yield lambda rows: _written(rows, f"{staging_dir}/{uuid.uuid4().hex}")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read it back, letting Spark delete the now-unneeded shuffle files."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise ``TimeoutError`` after ``seconds``; 0 is no limit."""
    if not seconds:
        yield
        return
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # A single cancellation could land between two jobs, so repeat it until the block exits.
        while not finished.wait(0.2 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"Stopped after the limit of {seconds} seconds."
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
