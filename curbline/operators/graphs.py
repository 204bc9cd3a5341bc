"""Graph algorithms over an edge list with one row per integer ``source`` and ``target`` pair.

Each algorithm iterates a join until convergence and uses checkpoints to truncate its lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.operators.joins import broadcast_if_small, skew_aware_join
from curbline.storage.workspace import checkpoint

_STEPS_PER_CHECKPOINT = 6


def pagerank(edges: DataFrame, damping: float, tolerance: float = 1e-10) -> DataFrame:
    """Compute the weighted PageRank of each ``node``, returned as ``share``.

    With probability ``damping`` the random walk follows an edge, chosen by ``weight``. Otherwise,
    and always at a dangling node, it teleports to a random node. A node's rank is therefore its
    inflow plus a uniform teleport term, recomputed at each checkpoint of the power iteration.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    state = checkpoint(_distinct_nodes(edges).withColumn("inflow", F.lit(0.0)))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = (damping * F.col("weight") / F.col("leaving")).alias("chance")
    transitions = skew_aware_join(edges, out_weights, ["source"]).select(
        "source", "target", probability
    )
    # Zero-probability self-loops carry every node and its previous inflow into the next iteration.
    transitions = broadcast_if_small(
        checkpoint(transitions.union(state.select("node", "node", F.lit(0.0))))
    )

    node_count = state.count()
    teleport = 1.0
    total_mass = 1.0
    converged = node_count == 0
    while not converged:
        inflow = F.sum((F.col("inflow") + teleport) * F.col("chance")).alias("inflow")
        prev_inflow = F.max(
            F.when(F.col("source") == F.col("target"), F.col("inflow"))
        ).alias("before")
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = state.withColumnRenamed("node", "source").join(
                transitions, "source"
            )
            state = contributions.groupBy(F.col("target").alias("node")).agg(
                inflow, prev_inflow
            )
        state = checkpoint(state)
        delta = F.abs(F.col("inflow") - F.col("before"))
        inflow_sum, prev_inflow_sum, residual = state.agg(
            *map(F.sum, ("inflow", "before", delta))
        ).first()
        total_mass = prev_inflow_sum + node_count * teleport
        teleport = (total_mass - inflow_sum) / node_count
        converged = residual <= tolerance * total_mass
    return state.select(
        "node", ((F.col("inflow") + teleport) / total_mass).alias("share")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    Edges must have a positive ``length``. Runs Bellman-Ford from all sources at once, extending only
    the paths that improved in the previous iteration.
    """
    has_distinct_endpoints = F.col("source") != F.col("target")
    paths = edges.filter(has_distinct_endpoints).select("source", "target", "length")
    next_hops = paths.toDF("target", "beyond", "extra")
    frontier = paths
    while not frontier.isEmpty():
        candidates = skew_aware_join(frontier, next_hops, ["target"]).select(
            "source",
            F.col("beyond").alias("target"),
            (F.col("length") + F.col("extra")).alias("length"),
        )
        merged = checkpoint(
            paths.withColumn("before", F.col("length"))
            .unionByName(
                candidates.filter(has_distinct_endpoints), allowMissingColumns=True
            )
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"), F.min("before").alias("before"))
        )
        paths = merged.drop("before")
        frontier = merged.filter(~F.col("length").eqNullSafe(F.col("before"))).drop(
            "before"
        )
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node ID in its weakly connected ``component``.

    Each iteration hooks every label onto its lowest adjacent label, then applies pointer jumping.
    """
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in (("source", "target"), ("target", "source"))
    ]
    adjacency = edges.select(F.inline(F.array(*directions)))
    labels = checkpoint(_distinct_nodes(edges).withColumn("component", F.col("node")))
    while True:
        neighbour_labels = skew_aware_join(
            adjacency, labels.toDF("neighbour", "lower"), ["neighbour"]
        )
        label_updates = checkpoint(
            skew_aware_join(neighbour_labels, labels, ["node"])
            .filter(F.col("lower") < F.col("component"))
            .select(F.explode(F.array("node", "component")).alias("node"), "lower")
            .groupBy("node")
            .agg(F.min("lower").alias("component"))
        )
        if label_updates.isEmpty():
            return labels
        merged = checkpoint(
            labels.unionByName(label_updates)
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        compressed = skew_aware_join(
            merged.toDF("node", "via"), merged.toDF("via", "component"), ["via"]
        )
        labels = checkpoint(compressed.select("node", "component"))


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()
