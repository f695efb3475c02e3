"""Recommend applications based on the connections of similar accounts.

Accounts are segmented by label propagation on the bipartite account-application graph. Each account
is recommended its segment's most connected applications, with global popularity as the prior. Every
step is linear in the number of connections, with no pairwise account or application comparisons.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weektally.functions.measures import is_live
from weektally.lifecycle.timelines import drop_null_keys
from weektally.model import CONNECTION_KEYS
from weektally.operators.numbering import number_rows
from weektally.operators.snapshots import latest_week
from weektally.session import materialize, stage
from weektally.sources.tables import read_table

log = logging.getLogger(__name__)

# Applications connected by a larger share of accounts are too common to be a useful signal.
NICHE_SHARE = 0.02

# An application's vote for its segment is damped until it has about this many accounts.
VOTE_DAMPING = 10

# Weight of the global popularity prior, as an equivalent number of segment accounts.
PRIOR_ACCOUNTS = 20

# Accounts are joined to their segment's ranking in pages of this many applications.
PAGE_SIZE = 8

# Number of salt buckets for joining to the global ranking.
NUM_BUCKETS = 512


@dataclass(frozen=True)
class Recommendations:
    """Recommendations, with the number of adopting accounts for the model and the baseline."""

    suggestions: DataFrame
    hits: int
    popular_hits: int


def find_segments(
    interactions: DataFrame, popularity: DataFrame, passes: int
) -> DataFrame:
    """Segment accounts by label propagation and return ``account_id, segment, n_known``.

    Each account's label is seeded with its most popular app, preferring niche apps.
    """
    seed = F.max(F.struct(F.col("share") < NICHE_SHARE, "share", "app_id")).app_id
    segments = (
        interactions.join(popularity, "app_id")
        .groupBy("account_id")
        .agg(seed.alias("segment"), F.count("*").alias("n_known"))
    )
    for _ in range(passes):
        votes = (
            interactions.join(materialize(segments), "account_id")
            .groupBy("segment", "app_id")
            .count()
            .groupBy("app_id")
            .agg(
                F.max(F.struct("count", "segment")).segment.alias("segment"),
                # Use integer votes so that sums do not depend on aggregation order.
                F.floor(1000 * F.max("count") / (F.sum("count") + VOTE_DAMPING)).alias(
                    "vote"
                ),
            )
        )
        segments = (
            interactions.join(stage(votes), "app_id")
            .groupBy("account_id", "segment")
            .agg(F.sum("vote").alias("vote"), F.count("*").alias("n_known"))
            .groupBy("account_id")
            .agg(
                F.max(F.struct("vote", "segment")).segment.alias("segment"),
                F.sum("n_known").alias("n_known"),
            )
        )
    return materialize(segments)


class Recommender:
    """Top-k recommender trained on ``interactions``, distinct ``account_id, app_id`` pairs.

    Recommendations are ``account_id, place, app_id`` rows, ranked best first. Applications that
    an account has already connected are excluded.
    """

    def __init__(self, interactions: DataFrame, top_k: int = 5, passes: int = 2):
        self._known, self._places = interactions, top_k
        n_accounts = interactions.agg(F.count_distinct("account_id")).scalar()
        shares = (
            interactions.groupBy("app_id")
            .count()
            .withColumn("share", F.col("count") / n_accounts)
        )
        self._popularity = stage(_rank_apps(shares.drop("count"), "share"))
        self._segments = find_segments(interactions, self._popularity, passes)

    def by_segment(self) -> DataFrame:
        """Recommend apps to every account, falling back to popular apps in sparse segments."""
        depths = self._segments.groupBy("segment").agg(
            F.max("n_known").alias("n_known")
        )
        fallback_apps = self._head(depths, self._popularity).select("segment", "app_id")
        scores = (
            self._known.join(self._segments, "account_id")
            .unionByName(fallback_apps, allowMissingColumns=True)
            .groupBy("segment", "app_id")
            .agg(F.count("account_id").alias("members"))
            .join(self._popularity, "app_id")
            .withColumn("score", F.col("members") + PRIOR_ACCOUNTS * F.col("share"))
            .select("segment", "app_id", "score")
        )
        ranking = _rank_apps(scores, "score", "segment")
        return self._best_unknown(self._head(self._segments, ranking, "segment"))

    def by_popularity(self, accounts: DataFrame) -> DataFrame:
        """Return popularity baseline recommendations for each ``account_id`` in ``accounts``."""
        target_accounts = self._segments.join(accounts, "account_id", "left_semi")
        return self._best_unknown(self._head(target_accounts, self._popularity))

    def _head(
        self, targets: DataFrame, ranking: DataFrame, *join_keys: str
    ) -> DataFrame:
        """Join each target to enough top-ranked apps to fill its top k after excluding known apps.

        With a global ranking, every target joins to the same first page, which causes skew. Targets
        are therefore salted, and the ranking is replicated to each salt bucket, truncated to the
        maximum depth that any target needs.
        """
        depth = F.col("n_known") + self._places
        n_buckets = 1 if join_keys else NUM_BUCKETS
        pages = ranking.filter(
            F.col("rank") <= targets.agg(F.max(depth)).scalar()
        ).select(
            "*",
            F.ceil(F.col("rank") / PAGE_SIZE).alias("page"),
            F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("lane"),
        )
        return (
            targets.withColumn(
                "lane", F.pmod(F.hash(*targets.columns), F.lit(n_buckets))
            )
            .withColumn(
                "page", F.explode(F.sequence(F.lit(1), F.ceil(depth / PAGE_SIZE)))
            )
            .join(pages, [*join_keys, "page", "lane"])
            .filter(F.col("rank") <= depth)
        )

    def _best_unknown(self, candidates: DataFrame) -> DataFrame:
        position = F.row_number().over(Window.partitionBy("account_id").orderBy("rank"))
        return (
            candidates.join(self._known, list(CONNECTION_KEYS), "left_anti")
            .select("account_id", position.alias("place"), "app_id")
            .filter(F.col("place") <= self._places)
        )


def _rank_apps(apps: DataFrame, score_col: str, *partition_cols: str) -> DataFrame:
    return number_rows(
        apps, [F.desc(score_col), "app_id"], "rank", within=partition_cols
    )


def backtest_recommendations(
    connections: DataFrame, holdout_days: int = 56, top_k: int = 5
) -> Recommendations:
    """Train on the weeks up to a cutoff and count accounts that later adopted a recommendation."""
    cutoff = latest_week(connections, days_before=holdout_days)
    interactions = stage(
        drop_null_keys(connections)
        .filter(is_live())
        .groupBy(*CONNECTION_KEYS)
        .agg(F.min("week_end").alias("first_week"))
        .select(*CONNECTION_KEYS, (F.col("first_week") <= cutoff).alias("known"))
    )
    recommender = Recommender(interactions.filter("known").drop("known"), top_k)
    adopted = interactions.filter(~F.col("known"))
    personalized = materialize(recommender.by_segment())
    baseline = recommender.by_popularity(adopted.select("account_id").distinct())
    hits, baseline_hits = (
        adopted.join(recs, list(CONNECTION_KEYS))
        .select("account_id")
        .distinct()
        .count()
        for recs in (personalized, baseline)
    )
    log.info(
        "%d accounts adopted a suggestion; %d one by popularity alone",
        hits,
        baseline_hits,
    )
    return Recommendations(personalized, hits, baseline_hits)


def app_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five new applications per account, holding out the last eight weeks."""
    return backtest_recommendations(
        read_table(spark, sf_dir, "connections")
    ).suggestions
