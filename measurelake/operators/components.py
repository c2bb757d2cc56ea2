"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from measurelake.storage.workspace import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row of ``node`` and ``component`` per node of the undirected edges ``(a, b)``.

    Each iteration merges every node towards its lowest-hash neighbour, which shrinks the graph by
    a constant factor. The iteration count is therefore logarithmic in the size of the largest
    component, regardless of its diameter. A component's label is one of its nodes. Nodes that have
    only self-loops are omitted.
    """
    workspace = Workspace(edges.sparkSession, "components")
    merges: list[DataFrame] = []
    # Materialize each iteration to keep the lineage and Spark's size estimates from growing.
    edges = workspace.store("links-0", _deduplicate_edges(edges))
    while not edges.isEmpty():
        step = len(merges)
        merges.append(workspace.store(f"merges-{step}", _merge_targets(edges, step)))
        contracted = _relabel(_relabel(edges, "a", merges[-1]), "b", merges[-1])
        edges = workspace.store(f"links-{step + 1}", _deduplicate_edges(contracted))
        workspace.remove(f"links-{step}")

    labels = merges.pop() if merges else edges.toDF("node", "component")
    for step_labels in reversed(merges):
        labels = _relabel(step_labels, "component", labels)
    return labels


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    self_labelled = df.withColumn("component", col("node"))
    return _relabel(self_labelled, "component", connected_components(edges))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's target after three hops to the lowest-hash neighbour (itself included)."""

    def hash_node(node: str):
        return xxhash64(lit(seed), node)

    min_endpoint = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    parents = candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )
    return _relabel(_relabel(parents, "component", parents), "component", parents)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)
