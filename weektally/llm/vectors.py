"""Shared vector search utilities: block partitioning, block-wise search and top-k merging."""

import io
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weektally.llm.arrays import list_sizes
from weektally.session import stage

# The index for one block of vectors, stored as named arrays.
IndexPart = Mapping[str, np.ndarray]

# Takes an index part and the ids and vectors of a query block. Returns the query ids, vector ids
# and scores of each query's top matches in that part.
SearchFunction = Callable[[IndexPart, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with a non-null id and only finite components."""
    all_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = vectors.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")


def assign_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Deduplicate rows and hash them into blocks of about ``block_size`` rows.

    Returns the DataFrame with a ``block`` column, and the number of blocks.
    """
    n_blocks = df.count() // block_size + 1
    block_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks))
    return df.distinct().withColumn("block", block_id), n_blocks


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding the shorter ones."""
    sizes = list_sizes(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def build_index(
    df: DataFrame,
    block_size: int,
    build_fn: Callable[[np.ndarray, np.ndarray], IndexPart],
) -> DataFrame:
    """Run ``build_fn(ids, matrix)`` on each block and stage the results as ``part, arrays``.

    Ids are sorted ascending within each block. The arrays are serialized as a single NumPy
    archive, which Spark treats as an opaque binary value.
    """

    def build_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        archive = io.BytesIO()
        matrix = as_matrix(block["embedding"].combine_chunks())
        np.savez(archive, **build_fn(block["vec_id"].to_numpy(), matrix))
        return pa.table({"part": pa.array(key), "arrays": [archive.getvalue()]})

    blocks, _ = assign_blocks(df, block_size)
    return stage(
        blocks.groupBy("block").applyInArrow(build_block, "part bigint, arrays binary")
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    block_size: int,
    search: SearchFunction,
    score_type: str,
) -> DataFrame:
    """Search every index part with every query block and return ``query_id, vec_id, score``.

    The query set can be as large as the indexed data, so it is not broadcast. Instead, a join
    produces one row of bounded size for each tile, i.e. each (index part, query block) pair.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, block in zip(batch["arrays"], batch["queries"]):
                part, (ids, vectors) = (
                    np.load(io.BytesIO(archive.as_py())),
                    block.values.flatten(),
                )
                matches = search(part, ids.to_numpy(), as_matrix(vectors))
                yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    blocks, n_blocks = assign_blocks(queries, block_size)
    n_parts = (index.agg(F.max("part")).first()[0] or 0) + 1
    query_blocks = blocks.groupBy("block").agg(
        F.collect_list(F.struct(*queries.columns)).alias("queries")
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    n_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["part", "block"]
    return (
        index.withColumn("block", explode_range(n_blocks))
        .repartition(n_tasks, *join_keys)
        .join(
            query_blocks.withColumn("part", explode_range(n_parts)).repartition(
                n_tasks, *join_keys
            ),
            join_keys,
        )
        .mapInArrow(search_tiles, f"query_id bigint, vec_id bigint, score {score_type}")
    )


def top_k_per_query(matches: DataFrame, k: int, order_by: Column) -> DataFrame:
    """Return the top ``k`` matches for each query as ``query_id, rank, vec_id, score``.

    Spark shuffles at most ``k`` rows per query from each task.
    """
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
