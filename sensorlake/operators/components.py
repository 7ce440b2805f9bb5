"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.skew import lookup_join
from sensorlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by a representative node.

    Each iteration merges every node into its smallest neighbour, and the edges between the merged nodes form
    the next, smaller graph. This resolves most components immediately. Alternate iterations rank nodes by a
    new hash, so even a long chain contracts in a logarithmic number of iterations (randomised
    contraction; Bögeholz, Brand and Todor, 2020). Nodes with only self-loops are not returned.
    """
    mappings = []
    for iteration in count():
        edges = materialize(edges.filter(F.col("a") != F.col("b")).distinct())
        if edges.isEmpty():
            break
        mappings.append(materialize(_merge_targets(edges, iteration)))
        edges = _remap_nodes(_remap_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = materialize(_remap_nodes(mapping, "component", components))
    return components.select("node", "component")


def _merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    ranks = {
        endpoint: F.xxhash64(F.lit(iteration), endpoint) if iteration % 2 else F.lit(0)
        for endpoint in "ab"
    }
    ranked = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("target")
        )
        .groupBy("node")
        .agg(F.min("target")["node"].alias("component"))
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    joined = lookup_join(df, targets, [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
