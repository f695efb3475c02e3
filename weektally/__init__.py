"""Build, export and deliver reports on weekly snapshots of application connections."""

__version__ = "0.1.0"
