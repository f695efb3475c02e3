"""Entity resolution for applications that were re-registered under a new id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import all_not_null, in_reported_tier, sum_or_zero
from weektally.operators.components import connected_components
from weektally.operators.hot_keys import with_group_aggregates
from weektally.operators.snapshots import latest_week
from weektally.session import materialize
from weektally.sources.tables import read_tables


def identity_groups(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Assign each application id to a group, with the group's size and latest total.

    Ids are grouped transitively by shared tokens or app codes, and ``group_id`` is the group's
    minimum id. Ids that share an identifier each get an edge to the minimum id among them, which
    avoids building pairwise edges.
    """
    identifiers = materialize(_get_identifiers(connections, apps))
    edges = with_group_aggregates(
        identifiers.filter(F.col("mark") != ""),
        ["kind", "mark"],
        "app_id",
        least=(F.min, "app_id"),
    )
    roots = connected_components(edges.select("app_id", "least")).toDF("app_id", "root")
    members = (
        identifiers.groupBy("app_id")
        .agg(sum_or_zero("total").alias("total"))
        .join(roots, "app_id", "left")
        .select("app_id", F.coalesce("root", "app_id").alias("group_id"), "total")
    )
    return with_group_aggregates(
        members,
        ["group_id"],
        "app_id",
        group_size=(F.sum, F.lit(1)),
        group_total=(F.sum, "total"),
    ).select("app_id", "group_id", "group_size", "group_total")


def _get_identifiers(connections: DataFrame, apps: DataFrame) -> DataFrame:
    """Return each id's app codes and tokens, including totals to avoid a second snapshot scan."""
    is_reported = (F.col("week_end") == latest_week(connections)) & in_reported_tier()
    codes = connections.select(
        "app_id",
        F.lit("code").alias("kind"),
        F.col("app_code").alias("mark"),
        F.when(is_reported, F.col("active")).alias("active"),
    )
    tokens = apps.select(
        "app_id", F.lit("token").alias("kind"), F.col("app_token").alias("mark")
    )
    return (
        codes.unionByName(tokens, allowMissingColumns=True)
        .filter(all_not_null("app_id"))
        .groupBy("app_id", "kind", "mark")
        .agg(F.sum("active").alias("total"))
    )


def app_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each application id to the group of ids that refer to the same application."""
    return identity_groups(*read_tables(spark, sf_dir, "connections", "apps"))
