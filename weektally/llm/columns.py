"""Add an operator's result columns to a DataFrame with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing fields with the same name."""
    names = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    )
    input_cols = (F.col("row")[name].alias(name) for name in names)
    return packed.select(
        *input_cols, *(column.alias(name) for name, column in results.items())
    )


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add each field of the ``result`` struct to ``df`` as a column, evaluating the struct once."""
    packed = df.select(F.struct("*").alias("row"), result.alias("result"))
    names = packed.schema["result"].dataType.names
    return unpack(packed, **{name: F.col("result")[name] for name in names})
