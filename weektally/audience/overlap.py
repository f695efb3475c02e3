"""Find pairs of applications that share accounts.

A naive self-join on account is quadratic in the size of the largest account, even though one shared
account is not enough to qualify a pair. This module uses an exact prefix-filter join instead
(Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006).

Accounts are ordered by application count, and each application's last (largest) account is excluded
from the self-join. Two applications that share two accounts still match on the smaller one. The
largest account is therefore never joined, and the second largest only pairs applications that also
share the largest, all of which qualify. A lookup then adds the excluded account back to the count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weektally.functions.measures import all_not_null, is_live, zero_if_null
from weektally.model import CONNECTION_KEYS
from weektally.operators.hot_keys import with_group_aggregates
from weektally.operators.snapshots import filter_latest_week
from weektally.session import materialize
from weektally.sources.tables import read_latest_partition

# Approximate block size for an account's applications. Each pair of blocks has its own join key.
BLOCK_SIZE = 256


def overlapping_apps(connections: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return application pairs that share at least two live accounts in the latest week."""
    memberships = materialize(_get_memberships(connections))
    candidates = _count_shared_accounts(
        memberships.filter(F.col("account_id") != F.col("last.account_id")), block_size
    )

    # Only the smaller of the two excluded accounts can be shared: the larger one sorts after all
    # of the other application's accounts.
    own_sorts_first = F.col("last") <= F.col("other_last")
    probes = candidates.withColumns(
        {
            "account_id": F.least("last", "other_last").account_id,
            "asked": F.when(own_sorts_first, F.col("other_app_id")).otherwise(
                F.col("app_id")
            ),
        }
    )
    lookup = memberships.select(
        "account_id", F.col("app_id").alias("asked"), F.lit(1).alias("found")
    )
    n_shared = F.col("n_met") + zero_if_null("found")
    n_union = F.col("n_accounts") + F.col("other_n_accounts") - n_shared
    return (
        probes.join(lookup, ["account_id", "asked"], "left")
        .filter(n_shared >= 2)
        .select(
            "app_id",
            "other_app_id",
            n_shared.alias("n_shared"),
            (n_shared / n_union).alias("jaccard"),
        )
    )


def _get_memberships(connections: DataFrame) -> DataFrame:
    """Return the latest week's distinct live connections with account and application statistics.

    ``n_apps`` is the account's application count. ``n_accounts`` is the application's account
    count, and ``last`` is its largest account.
    """
    live = filter_latest_week(connections).filter(
        is_live() & all_not_null(*CONNECTION_KEYS)
    )
    pairs = materialize(live.select(*CONNECTION_KEYS).distinct())
    one = F.lit(1)
    return with_group_aggregates(
        with_group_aggregates(pairs, ["account_id"], "app_id", n_apps=(F.sum, one)),
        ["app_id"],
        "account_id",
        n_accounts=(F.sum, one),
        last=(F.max, F.struct("n_apps", "account_id")),
    )


def _count_shared_accounts(memberships: DataFrame, block_size: int) -> DataFrame:
    """Count the shared accounts (``n_met``) per application pair using a blocked self-join."""
    n_blocks = F.ceil(F.col("n_apps") / block_size)
    app_columns = ("app_id", "n_accounts", "last")
    left = memberships.select(
        "account_id",
        F.pmod(F.xxhash64("app_id"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other_block"),
        *app_columns,
    )
    other_app_columns = [f"other_{name}" for name in app_columns]
    right = left.toDF("account_id", "other_block", "block", *other_app_columns)
    return (
        left.join(right, ["account_id", "block", "other_block"])
        .filter(F.col("app_id") < F.col("other_app_id"))
        .groupBy(*app_columns, *other_app_columns)
        .agg(F.count("*").alias("n_met"))
    )


def app_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return application pairs sharing accounts in the latest snapshot, with Jaccard similarity."""
    return overlapping_apps(read_latest_partition(spark, sf_dir))
