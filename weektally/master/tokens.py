"""Current and point-in-time application tokens. The master retains all historical rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.model import table_schema
from weektally.operators.loads import split_by_arrival
from weektally.session import work_folder
from weektally.sinks.load_table import DEFAULT_BUCKETS, LoadTable, hash_bucket
from weektally.sources.tables import read_table, read_tables
from weektally.trends.totals import app_totals

LOAD_CUTOFFS = (date(2024, 1, 1), date(2024, 4, 1))


def has_token() -> Column:
    """Return whether a master row has a non-null application id and a non-empty token."""
    token = F.col("app_token")
    return F.col("app_id").isNotNull() & token.isNotNull() & (token != "")


def _newest() -> Column:
    return F.max(F.struct("loaded_at", "app_token"))


def current_tokens(apps: DataFrame) -> DataFrame:
    """Return ``app_id, app_token`` from each id's latest valid row, breaking ties by max token."""
    return (
        apps.filter(has_token())
        .groupBy("app_id")
        .agg(_newest().app_token.alias("app_token"))
    )


def with_token_as_of(weekly_df: DataFrame, apps: DataFrame) -> DataFrame:
    """Add the token as of report time. Expects one row per ``app_id`` and ``week_end``.

    A report runs the day after its week ends, and master rows with a null ``loaded_at`` are treated
    as always present. The master is reduced to one row per application and day, then unioned with
    the weekly rows, so the window size is bounded by the number of calendar days.
    """
    effective_from = F.date_sub(F.to_date("loaded_at"), 1).alias("week_end")
    updates = apps.groupBy("app_id", effective_from).agg(_newest().alias("arrived"))
    as_of_window = Window.partitionBy("app_id").orderBy("week_end")
    return (
        weekly_df.unionByName(updates, allowMissingColumns=True)
        .withColumn("known", F.max("arrived").over(as_of_window))
        .filter(F.col("arrived").isNull())
        .select(
            *weekly_df.columns,
            "known.app_token",
            F.isnotnull("known").alias("registered"),
        )
    )


class TokenTable:
    """Stores each application's current token under ``root`` and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        schema = table_schema("apps")
        app_bucket = hash_bucket("app_id", buckets=buckets)
        self._tokens = LoadTable(
            spark,
            f"{root}/tokens",
            f"{schema}, first_load int",
            app_bucket,
            self._one_per_app,
        )
        self._rejected = LoadTable(
            spark, f"{root}/rejected", f"{schema}, load int", F.col("load")
        )

    def apply(self, load_id: int, apps: DataFrame) -> None:
        """Upsert a load. Older rows never overwrite newer ones, so load order does not matter."""
        rejected = apps.filter(~has_token()).withColumn("load", F.lit(load_id))
        accepted = apps.filter(has_token()).withColumn("first_load", F.lit(load_id))
        self._rejected.add(str(load_id), rejected)
        self._tokens.add(str(load_id), accepted)

    def tokens(self) -> DataFrame:
        return self._tokens.read()

    def quarantine(self) -> DataFrame:
        return self._rejected.read()

    @staticmethod
    def _one_per_app(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("app_id")
            .agg(_newest().alias("newest"), F.min("first_load").alias("first_load"))
            .select("app_id", "newest.app_token", "newest.loaded_at", "first_load")
        )


def weekly_totals_token_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return weekly totals per application with the master's token as of each report."""
    connections, apps = read_tables(spark, sf_dir, "connections", "apps")
    enriched = with_token_as_of(app_totals(connections), apps)
    return enriched.select("week_end", "app_id", "app_token", "registered", "total")


def app_master_upsert(
    spark: SparkSession,
    sf_dir: str,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    load_order: Sequence[int] = (1, 2, 3, 1),
) -> DataFrame:
    """Rebuild current tokens by upserting the master's loads. By default, one load is replayed."""
    loads = split_by_arrival(read_table(spark, sf_dir, "apps"), "loaded_at", cutoffs)
    table = TokenTable(spark, work_folder(spark, "tokens"))
    for load_id in load_order:
        table.apply(load_id, loads[load_id])
    return table.tokens()
