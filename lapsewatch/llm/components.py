"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map ``(node, other)`` edges between 64-bit integer IDs to ``(node, root)`` rows, one root per component.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then
    relabels the edges. Hashing gives the nodes a pseudorandom order, so even a long chain shrinks by
    a constant factor per iteration. Nodes with no edge to another node are omitted.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        contractions.append(SkewAwareLookup(_min_hash_neighbours(edges), "node"))
        for _ in ("one end", "the other end"):
            edges = (
                contractions[-1]
                .join(edges)
                .select(F.col("other").alias("node"), F.col("root").alias("other"))
            )
        edges = _deduplicate_edges(edges)

    roots = (
        contractions.pop().table
        if contractions
        else edges.withColumnRenamed("other", "root")
    )
    for contraction in reversed(contractions):
        lookup = SkewAwareLookup(
            roots.select(F.col("node").alias("root"), F.col("root").alias("last_root")),
            "root",
        )
        roots = lookup.join(contraction.table, "left").select(
            "node", F.coalesce("last_root", "root").alias("root")
        )
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return materialize(canonical_edges.filter("node != other").distinct())


def _min_hash_neighbours(edges: DataFrame) -> DataFrame:
    min_hash_node = F.when(
        F.xxhash64("node") < F.xxhash64("other"), F.col("node")
    ).otherwise(F.col("other"))
    candidate_roots = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_hash_node.alias("root")
    )
    return candidate_roots.groupBy("node").agg(
        F.min_by("root", F.xxhash64("root")).alias("root")
    )
