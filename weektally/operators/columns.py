"""Helpers to select, validate, cast and rename columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaError(ValueError):
    """Raised when an input column is missing, ambiguous or of the wrong type."""


def quoted_col(name: str) -> Column:
    """Return a quoted column reference, allowing names that contain dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns case-insensitively, returning them in the order and casing of ``names``."""
    selected = []
    for name in names:
        matches = [column for column in df.columns if column.lower() == name.lower()]
        if len(matches) != 1:
            reason = "is ambiguous" if matches else "is missing"
            raise SchemaError(
                f"Column {name} {reason}; the input has {', '.join(df.columns)}."
            )
        selected.append(quoted_col(matches[0]).alias(name))
    return df.select(*selected)


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Select the ``{name: type}`` columns, raising on a type mismatch instead of casting."""
    selected = select_columns(df, expected_types)
    mismatches = [
        f"{name} is {dtype}, not {expected_types[name]}"
        for name, dtype in selected.dtypes
        if dtype != expected_types[name]
    ]
    if mismatches:
        raise SchemaError(f"Wrong column types: {'; '.join(mismatches)}.")
    return selected


def cast_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls."""
    return df.select(
        *(quoted_col(name).cast("string").alias(name) for name in df.columns)
    )


def apply_layout(df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Select the ``{column: header}`` columns in order and rename them to their headers."""
    return select_columns(df, layout).toDF(*layout.values())
