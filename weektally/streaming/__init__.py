"""Structured Streaming jobs that incrementally update stored tables as files arrive."""

from weektally.streaming.deliveries import (
    stream_publish_exports,
    stream_unconfirmed_runs,
)
from weektally.streaming.snapshots import (
    stream_connection_state,
    stream_live_connections,
    stream_snapshot_dedup,
)

__all__ = [
    "stream_connection_state",
    "stream_live_connections",
    "stream_publish_exports",
    "stream_snapshot_dedup",
    "stream_unconfirmed_runs",
]
