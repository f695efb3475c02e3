"""Audience metrics: account reach, connection age and overlap between applications."""

from weektally.audience.overlap import app_overlap
from weektally.audience.sketches import approx_connection_age, approx_rolling_reach

__all__ = [
    "app_overlap",
    "approx_connection_age",
    "approx_rolling_reach",
]
