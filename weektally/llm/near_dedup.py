"""Near-duplicate document detection, using an inverted-index join on MinHash coordinates.

Each distinct shingle set is indexed by its (coordinate, value) pairs. Two sets are candidates if
they collide in ``min_collisions`` buckets. Such a pair must collide in the *prefix* of both: the
buckets left after a set drops its ``min_collisions - 1`` largest. This prefix filter keeps large
boilerplate buckets out of the join; collisions in dropped buckets are counted from the signatures.

The join also skips pairs that are already connected. The first pass compares each bucket member
only with the bucket's hub (its most typical member), which connects a group of near duplicates in
linear time. The second pass compares all pairs still in different components, so no link is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektally.llm.groups import find_connected_components
from weektally.llm.minhash import COORDINATE_BITS, MinHash
from weektally.operators.hot_keys import keep_first
from weektally.session import stage, staging

TILE_ROWS = 512

Materializer = Callable[[DataFrame], DataFrame]

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, parity binary"
)


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per id in ``documents (doc_id, text)``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Words are split on ASCII whitespace, with A to Z lowercased. Every match between different
    shingle sets is verified on the full texts, regardless of length. ``tile_rows`` limits the work
    in one step of a task and does not affect the result.

    A text shorter than a shingle is treated as a single shingle. A null or blank text has no
    shingles and matches nothing. If several rows share an id, the one with the most shingles is
    used. Rows with a null id and extra columns are ignored. Empty input gives an empty result.
    """
    return _label_duplicates(documents, minhash, tile_rows).drop("version")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row per kept document, with all columns. All rows with a null id are retained."""
    kept_docs = _label_duplicates(documents, minhash, TILE_ROWS).filter("kept")
    join_keys = ["doc_id", "version"]
    rows = _select_with_keys(documents, F.struct("*").alias("row")).dropDuplicates(
        join_keys
    )
    null_id_rows = documents.filter(F.col("doc_id").isNull())
    return (
        rows.join(kept_docs, join_keys, "left_semi").select("row.*").union(null_id_rows)
    )


def _select_with_keys(documents: DataFrame, column: Column | str) -> DataFrame:
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("version"),
        column,
    )


def _label_duplicates(
    documents: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    texts = _select_with_keys(documents, "text")
    with staging(documents.sparkSession) as materialize:
        digests, shared_buckets = _find_shared_buckets(texts, minhash, materialize)
        distinct_sets = keep_first(
            digests.filter(F.col("n_shingles") > 0), ["digest"], ["doc_id"]
        )
        candidates = materialize(
            _prepare_candidates(
                distinct_sets.join(shared_buckets, "doc_id"), texts, minhash
            )
        )

        hub_pairs = _hub_candidate_pairs(candidates, minhash, materialize)
        hub_edges = materialize(_verify_pairs(hub_pairs, candidates, minhash))
        cross_pairs = _cross_group_pairs(
            candidates,
            find_connected_components(hub_edges),
            minhash,
            tile_rows,
            materialize,
        )
        components = find_connected_components(
            hub_edges.union(
                materialize(_verify_pairs(cross_pairs, candidates, minhash))
            )
        )

        component_id = F.coalesce("root", "doc_id")
        roots = materialize(
            distinct_sets.join(components, "doc_id", "left").select(
                "digest", component_id.alias("root")
            )
        )
        return stage(
            digests.join(roots, "digest", "left").select(
                "doc_id",
                "version",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _find_shared_buckets(
    texts: DataFrame, minhash: MinHash, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle-set digest, and the shared bucket ``keys`` of each candidate.

    Keys are sorted rarest first and deduplicated, so duplicate input rows do not grow the array.
    """
    with staging(texts.sparkSession) as materialize_temp:
        signatures = texts.mapInArrow(
            minhash.sign, f"doc_id bigint, version bigint, {_SIGNATURE_SCHEMA}"
        )
        signatures = materialize_temp(signatures.drop("parity"))
        key = F.explode("signature").alias("key")
        postings = signatures.filter(F.col("n_shingles") > 0).select("doc_id", key)
        # Materialize the bucket sizes separately so that Spark can split the join on a skewed key.
        bucket_sizes = materialize_temp(
            postings.groupBy("key").count().filter(F.col("count") > 1)
        )
        shared_buckets = (
            postings.join(bucket_sizes, "key")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_set(F.struct("count", "key")).alias("lists"))
            .filter(F.size("lists") >= minhash.min_collisions)
            .select("doc_id", F.sort_array("lists")["key"].alias("keys"))
        )
        most_shingles_first = [F.desc("n_shingles"), "version"]
        return materialize(
            keep_first(signatures.drop("signature"), ["doc_id"], most_shingles_first)
        ), materialize(shared_buckets)


def _prepare_candidates(
    shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add prefixes and texts to ``shingle_sets``.

    Recomputing signatures for these few candidates avoids shuffling them for every document.
    """

    def extract_value(key: Column) -> Column:
        return F.shiftright(key, COORDINATE_BITS).bitwiseAND(0x7FFFFFFF).cast("int")

    def extract_coordinate(key: Column) -> Column:
        return key.bitwiseAND((1 << COORDINATE_BITS) - 1).cast("smallint")

    prefix = F.slice("keys", 1, F.size("keys") - minhash.min_collisions + 1)
    return (
        shingle_sets.join(texts, ["doc_id", "version"])
        .dropDuplicates(["doc_id", "version"])
        .select("doc_id", "keys", F.col("text").alias("whole"), "text")
        .mapInArrow(
            minhash.sign,
            f"doc_id bigint, keys array<bigint>, whole string, {_SIGNATURE_SCHEMA}",
        )
        .withColumn("keys", F.array_intersect("keys", "signature"))
        .filter(F.size("keys") >= minhash.min_collisions)
        .select(
            *("doc_id", "n_shingles", "parity"),
            F.col("whole").alias("text"),
            F.size("keys").alias("n_shared"),
            prefix.alias("prefix"),
            F.transform(prefix, extract_coordinate).alias("posted"),
            F.transform("signature", extract_value).alias("sketch"),
        )
    )


def _hub_candidate_pairs(
    candidates: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Return candidate pairs between each bucket's members and its hub.

    The hub is the member with the most shared buckets.
    """
    postings = candidates.select("doc_id", "n_shared", F.explode("prefix").alias("key"))
    hub_id = F.min(F.struct(-F.col("n_shared"), "doc_id"))["doc_id"]
    hubs = materialize(postings.groupBy("key").agg(hub_id.alias("other")))
    pairs = (
        postings.join(hubs, "key")
        .select(F.col("doc_id").alias("one"), "other")
        .filter(F.col("one") != F.col("other"))
        .distinct()
    )
    matches = F.zip_with(
        "one_sketch", "other_sketch", lambda left, right: left == right
    )
    n_collisions = F.size(F.array_remove(matches, False))
    pairs_with_sketches = _join_pair_column(pairs, candidates, "sketch")
    return pairs_with_sketches.filter(n_collisions >= minhash.min_collisions).select(
        "one", "other"
    )


def _cross_group_pairs(
    candidates: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Return all candidate pairs whose documents are in different ``components``.

    Members outside a bucket's largest component probe the whole bucket. Both sides are split into
    blocks, so a large bucket produces many tiles and a single-component bucket produces none.
    """
    entry = F.struct("doc_id", "root", "n_shingles", "sketch", "posted", "parity")
    labeled_candidates = materialize(
        candidates.join(components, "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
        .select("doc_id", "root", "prefix", entry.alias("entry"))
    )
    postings = labeled_candidates.select(
        F.explode("prefix").alias("key"), "root", "doc_id"
    )
    n_members = F.sum("count")
    n_probes = F.sum("count") - F.max("count")
    unresolved_buckets = materialize(
        postings.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("root", "count").alias("main_root"),
            F.ceil(n_probes / tile_rows).alias("probe_blocks"),
            F.ceil(n_members / tile_rows).alias("member_blocks"),
        )
        .filter(F.col("probe_blocks") > 0)
    )

    def assign_tiles(
        is_probe: bool, own_blocks_col: str, other_blocks_col: str
    ) -> Column:
        own_block = F.pmod(F.xxhash64("doc_id"), own_blocks_col)

        def build_tile(other_block: Column) -> Column:
            row, column = (
                (own_block, other_block) if is_probe else (other_block, own_block)
            )
            return F.struct(
                F.lit(is_probe).alias("probing"), row.alias("i"), column.alias("j")
            )

        return F.transform(
            F.sequence(F.lit(0), F.col(other_blocks_col) - 1), build_tile
        )

    member_tiles = assign_tiles(False, "member_blocks", "probe_blocks")
    member_and_probe_tiles = F.concat(
        member_tiles, assign_tiles(True, "probe_blocks", "member_blocks")
    )
    tiles = F.when(F.col("root") == F.col("main_root"), member_tiles).otherwise(
        member_and_probe_tiles
    )
    return (
        postings.join(unresolved_buckets, "key")
        .join(labeled_candidates.select("doc_id", "entry"), "doc_id")
        .select("key", "main_root", "entry", F.inline(tiles))
        .repartition("key", "i", "j")
        .groupBy("key", "i", "j", "main_root")
        .agg(
            F.collect_list(F.when(F.col("probing"), F.col("entry"))).alias("probes"),
            F.collect_list(F.when(~F.col("probing"), F.col("entry"))).alias("members"),
        )
        .mapInArrow(minhash.colliding_pairs, "one bigint, other bigint")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs_with_texts = _join_pair_column(pairs, candidates, "text")
    return pairs_with_texts.mapInArrow(minhash.confirm, "one bigint, other bigint")


def _join_pair_column(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Join ``column`` onto ``pairs (one, other)`` for both documents."""
    for side in ("one", "other"):
        pairs = pairs.join(
            candidates.select("doc_id", column).toDF(side, f"{side}_{column}"), side
        )
    return pairs
