"""Upload each installation's exports to its own receiver, authenticating at upload time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.functions.export_names import export_name_at
from weektally.operators.hot_keys import keep_first
from weektally.session import stage
from weektally.sinks.receivers import (
    DENIED,
    GuardedReceiver,
    HttpReceiver,
    Issuer,
    SignedIn,
)
from weektally.sinks.upload import send_routed, store_receipts
from weektally.sources.output_folders import export_path


def get_export_routes(runs: DataFrame) -> DataFrame:
    """Return each ``export`` path with the ``upload_url`` of the latest run that wrote to it."""
    path = F.concat_ws("/", "out_dir", export_name_at("run_at"))
    runs_with_path = runs.filter(F.col("out_dir").isNotNull()).withColumn(
        "export", path
    )
    latest_runs = keep_first(
        runs_with_path, ["export"], [F.desc("run_at"), F.desc("run_id")]
    )
    return latest_runs.select("export", "upload_url")


def publish_by_route(
    runs: DataFrame,
    files: DataFrame,
    issuer: Issuer,
    receipts_dir: str,
    receiver_factory: Callable[[str], GuardedReceiver] = HttpReceiver,
    max_senders: int | None = 32,
) -> DataFrame:
    """Upload each logged run's export to its ``upload_url``, then store and return the receipts.

    Tasks request each receiver's credentials from ``issuer`` and refresh them on expiry. A
    receipt's ``status`` is ``delivered``, ``no_receiver`` if the URL is blank, ``denied`` if the
    issuer rejects the request, or ``failed``. An unsuccessful upload does not block other files.
    """
    routed = files.join(
        stage(get_export_routes(runs)), export_path(files) == F.col("export")
    ).select("path", "upload_url", F.col("body").cast("binary").alias("content"))
    has_url = F.coalesce(F.trim("upload_url") != "", F.lit(False))
    sent = send_routed(
        routed.filter(has_url),
        lambda url: SignedIn(receiver_factory(url), issuer),
        max_senders,
    )
    unsent = routed.filter(~has_url).select(
        "path", "upload_url", F.lit(False).alias("ok")
    )
    status = (
        F.when(~has_url, "no_receiver")
        .when(F.col("ok"), "delivered")
        .when(F.col("response").startswith(DENIED), "denied")
        .otherwise("failed")
    )
    receipts = sent.unionByName(unsent, allowMissingColumns=True).withColumn(
        "status", status
    )
    return store_receipts(receipts, receipts_dir)
