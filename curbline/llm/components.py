"""Connected components of a large graph with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm import arrays
from curbline.storage.workspace import Stage

EDGE_SCHEMA = "node bigint, parent bigint"


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return ``EDGE_SCHEMA`` edges linking each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root][has_parent]}
    )


def find_component_roots(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` point from a node to a smaller one. Each iteration replaces a node's smallest parent
    with its grandparent (pointer jumping), halving every path, and then merges components locally
    in each task. It converges when every component is a star. A node has at most one parent per
    batch; its children, which may make up a third of the graph, are never collected.
    """
    sorted_parents = F.sort_array(F.collect_set("parent")).alias("above")
    while True:
        nodes = stage(edges.groupBy("node").agg(sorted_parents)).withColumn(
            "parent", F.col("above")[0]
        )
        grandparents = nodes.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        joined = nodes.join(grandparents, "parent", "left")
        if not joined.filter(
            (F.size("above") > 1) | F.col("grandparent").isNotNull()
        ).count():
            return nodes.select("node", F.col("parent").alias("root"))
        other_parents = F.slice("above", 2, F.size("above"))
        neighbors = F.array_append(
            other_parents, F.coalesce("grandparent", "parent")
        ).alias("relatives")
        edges = joined.select("node", neighbors).mapInArrow(
            _merge_neighborhoods, EDGE_SCHEMA
        )


def _merge_neighborhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbors, offsets = arrays.from_lists(batch["relatives"])
        yield build_spanning_forest(
            batch["node"].to_numpy()[arrays.parent_indices(offsets)], neighbors
        )
