"""Registry of all queries by name. Each takes a SparkSession and a directory of Parquet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weektally import (
    archive,
    audience,
    delivery,
    export,
    lifecycle,
    master,
    models,
    plans,
    quality,
    streaming,
    trends,
)

_PACKAGES = (
    plans,
    export,
    delivery,
    archive,
    quality,
    master,
    trends,
    lifecycle,
    audience,
    models,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
