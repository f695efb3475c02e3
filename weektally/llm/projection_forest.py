"""Approximate nearest-neighbour search using forests of random-projection trees."""

import heapq
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.llm.vectors import (
    IndexPart,
    top_k_per_query,
    build_index,
    search_index,
    filter_valid_vectors,
)


@dataclass(frozen=True)
class ProjectionForest:
    """A random-projection index. Each row of ``parts`` holds a block of vectors and its trees.

    Vectors are hash-partitioned into blocks, so dense clusters and heavily duplicated vectors are
    spread evenly. ``parts`` can be written and read like any table.
    """

    parts: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        trees: int = 48,
        leaf_rows: int = 32,
        block_rows: int = 16_384,
        seed: int = 0,
    ):
        """Build an index over ``vectors (vec_id, embedding)``.

        Rows with a null id are skipped, as are vectors that are null, zero or have a null or
        non-finite component. Duplicate rows count once, shorter vectors are zero-padded, and extra
        columns are ignored. The result is deterministic.
        """

        def build_part(ids: np.ndarray, matrix: np.ndarray) -> IndexPart:
            rng = np.random.default_rng(seed)
            depth = max(0, math.ceil(math.log2(len(ids) / max(leaf_rows, 2))))
            tree_arrays = [_build_tree(matrix, depth, rng) for _ in range(trees)]
            forest = zip(
                ("normals", "cuts", "orders"), map(np.stack, zip(*tree_arrays))
            )
            return dict(forest, ids=ids, vectors=matrix)

        return cls(
            build_index(_filter_nonzero_vectors(vectors), block_rows, build_part)
        )

    def nearest(
        self,
        queries: DataFrame,
        k: int,
        candidates: int = 10_000,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows found per query.

        In each index part, a query visits leaves until it has scanned ``candidates`` entries and
        found at least ``k`` other rows; raising ``candidates`` improves recall. ``score`` is the
        exact Euclidean distance, with ties broken by the smaller ``vec_id``. Queries are validated
        like the indexed rows and never match their own id. If fewer than ``k`` rows are available,
        all are returned; an empty index gives an empty result.
        """

        def search_part(
            part: IndexPart, query_ids: np.ndarray, query_vectors: np.ndarray
        ) -> tuple:
            ids, normals, thresholds, leaf_orders = map(
                part.get, ("ids", "normals", "cuts", "orders")
            )
            n_dims = normals.shape[-1]
            width = max(n_dims, query_vectors.shape[1])
            vectors = _pad_to_width(part["vectors"], width)
            results = []
            for query_id, query in zip(query_ids, _pad_to_width(query_vectors, width)):
                margins = normals @ query[:n_dims].astype(normals.dtype) - thresholds
                rows = _search_leaves(
                    margins, leaf_orders, ids != query_id, candidates, k
                )
                distances = _distances(vectors, rows, query)
                top_k_with_ties = np.flatnonzero(
                    distances <= np.sort(distances)[:k].max(initial=0)
                )
                top_k = top_k_with_ties[
                    np.argsort(distances[top_k_with_ties], kind="stable")[:k]
                ]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
                )
            return tuple(map(np.concatenate, zip(*results)))

        neighbours = search_index(
            self.parts,
            _filter_nonzero_vectors(queries),
            block_rows,
            search_part,
            "double",
        )
        return top_k_per_query(neighbours, k, F.asc("score"))


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    nonzero_vectors = filter_valid_vectors(vectors).filter(
        F.exists("embedding", lambda x: x != 0)
    )
    dtype = (
        "array<float>"
        if ("embedding", "array<float>") in nonzero_vectors.dtypes
        else "array<double>"
    )
    return nonzero_vectors.withColumn("embedding", F.col("embedding").cast(dtype))


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix.astype(float), ((0, 0), (0, width - matrix.shape[1])))


def _distances(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors.take(rows, axis=0)
    differences -= query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _build_tree(
    vectors: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return one tree's normals and thresholds in heap order, and its row indices in leaf order.

    Each node projects its rows onto the line through two of them, chosen at random, and splits at
    the median. This keeps the tree balanced, even with duplicate vectors, so it needs no pointers.
    """
    n_rows, n_dims = vectors.shape
    normals = np.empty((2**depth - 1, n_dims), vectors.dtype)
    thresholds = np.empty(2**depth - 1)
    order = np.arange(n_rows, dtype=np.int32)
    for level in range(depth):
        child_bounds = np.arange((2 << level) + 1) * n_rows >> (level + 1)
        starts = child_bounds[:-1:2]
        midpoints = child_bounds[1::2]
        sizes = np.diff(child_bounds[::2])
        pivot_a = rng.integers(sizes)
        pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
        directions = vectors[order[starts + pivot_a]] - vectors[order[starts + pivot_b]]
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True),
            np.finfo(directions.dtype).tiny,
        )
        node_ids = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        projections = np.einsum(
            "ij,ij->i", vectors.take(order, axis=0), directions.take(node_ids, axis=0)
        )
        permutation = np.lexsort((projections, node_ids))
        order = order[permutation]
        projections = projections[permutation]
        level_nodes = slice((1 << level) - 1, (2 << level) - 1)
        normals[level_nodes], thresholds[level_nodes] = (
            directions,
            (projections[midpoints - 1] + projections[midpoints]) / 2,
        )
    return normals, thresholds, order


def _search_leaves(
    margins: np.ndarray,
    leaf_orders: np.ndarray,
    allowed: np.ndarray,
    budget: int,
    k: int,
) -> np.ndarray:
    """Return sorted candidate row indices from a best-first search of the leaves.

    All trees share one priority queue. A branch's cost is the sum of squared margins at the splits
    on its path where the query falls on the other side.
    """
    (n_trees, n_nodes), n_rows = margins.shape, len(allowed)
    queue = [(0.0, tree, 0) for tree in range(n_trees)]
    seen = np.zeros(n_rows, bool)
    while queue and (budget > 0 or np.count_nonzero(seen & allowed) < k):
        cost, tree, node = heapq.heappop(queue)
        while node < n_nodes:
            margin = margins.item(tree, node)
            heapq.heappush(
                queue, (cost + margin * margin, tree, 2 * node + 2 - (margin > 0))
            )
            node = 2 * node + 1 + (margin > 0)
        leaf = node - n_nodes
        rows = leaf_orders[
            tree, leaf * n_rows // (n_nodes + 1) : (leaf + 1) * n_rows // (n_nodes + 1)
        ]
        seen[rows] = True
        budget -= len(rows)
    return np.flatnonzero(seen & allowed)
