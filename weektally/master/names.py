"""Application name history. A rename shows up as a new row in the report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import all_not_null
from weektally.sources.tables import read_table


def name_versions(connections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history, with each version valid until the next one starts.

    Each week uses its most frequent name, with ties broken by ascending name. This reduces the
    data to one row per application and week before any window is applied.
    """
    weekly_names = (
        connections.filter(all_not_null("app_id", "week_end", "app_name"))
        .groupBy("app_id", "week_end", "app_name")
        .agg((-F.count("*")).alias("rarity"))
        .groupBy("app_id", "week_end")
        .agg(F.min(F.struct("rarity", "app_name")).app_name.alias("app_name"))
    )
    by_week = Window.partitionBy("app_id").orderBy("week_end")
    by_version = Window.partitionBy("app_id").orderBy("version")
    return (
        weekly_names.withColumn(
            "renamed", ~F.equal_null("app_name", F.lag("app_name").over(by_week))
        )
        .withColumn("version", F.count_if("renamed").over(by_week).cast("int"))
        .groupBy("app_id", "version", "app_name")
        .agg(F.min("week_end").alias("valid_from"), F.count("*").alias("n_weeks"))
        .withColumn("valid_to", F.lead("valid_from").over(by_version))
        .select("app_id", "version", "app_name", "valid_from", "valid_to", "n_weeks")
    )


def app_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each application's name versions with their validity periods."""
    return name_versions(read_table(spark, sf_dir, "connections"))
