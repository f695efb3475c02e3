"""Connected components for graphs made up mostly of small clusters and a few large stars."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weektally.operators.components import connected_components
from weektally.session import stage

LINKS_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``doc_id, root`` for each id, where ``root`` is the minimum id in its component.

    ``edges (one, other)`` should already be materialized. Edges are repartitioned evenly,
    regardless of id, and each partition is contracted locally, leaving at most one root per id
    and partition. Only edges between those roots go through the iterative shuffles in
    ``connected_components``.
    """
    partitioned = edges.repartition(edges.count() // links_per_task + 1)
    contracted = stage(
        partitioned.mapInArrow(_contract_edges, "doc_id bigint, root bigint")
        .groupBy("doc_id")
        .agg(F.min("root").alias("node"), F.collect_set("root").alias("roots"))
    )
    components = connected_components(contracted.select("node", F.explode("roots")))
    return contracted.join(components, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("root")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.stack((batch["one"], batch["other"])) for batch in batches]
    if not edge_arrays:
        return
    ids, edges = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"doc_id": ids, "root": ids[parent]})
