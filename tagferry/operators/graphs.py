"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared scratch storage, which keeps query plans short and limits
recomputation after an executor failure to the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in the undirected edges `(source, target)`.

    The label is an arbitrary node of the component; nodes with only self-loops are omitted.
    Each iteration merges every node into the lowest-hash node among itself and its neighbours,
    which shrinks the graph by a constant fraction regardless of topology (randomised contraction;
    see Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). The first
    iteration scans the edges several times, so they should be materialized.
    """
    edges = edges.filter("source != target")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_contract_neighbours(edges, seed=len(mappings)), "merges")
        )
        contracted_edges = relabel(
            relabel(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        edges = materialize(_normalize_edges(contracted_edges), "edges")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return materialize(labels, "components")


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unmatched nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_label"), [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")


def shortest_distances(edges: DataFrame) -> DataFrame:
    """Return the directed transitive closure as `source`, `target` and shortest `distance`.

    Each iteration self-joins the known paths, doubling the maximum path length covered. Paths that
    return to their source are dropped, so cyclic graphs are safe.
    """
    paths = edges.filter("source != target").selectExpr(
        "source", "target", "1 AS distance"
    )
    max_distance = 1
    while True:
        heads = paths.toDF("source", "via", "head")
        tails = paths.toDF("via", "target", "tail")
        extended_paths = heads.join(tails, "via").selectExpr(
            "source", "target", "head + tail"
        )
        grouped = paths.union(extended_paths.filter("source != target")).groupBy(
            "source", "target"
        )
        paths = materialize(grouped.agg(F.min("distance").alias("distance")), "paths")
        max_distance *= 2
        if paths.filter(f"distance = {max_distance}").isEmpty():
            return paths


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = "least(source, target) AS source", "greatest(source, target) AS target"
    return edges.filter("source != target").selectExpr(*endpoints).distinct()


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        f"struct(xxhash64({seed}, {column}) AS rank, {column} AS node)"
        for column in ("source", "target")
    )
    candidates = edges.selectExpr(
        f"least({source}, {target}) AS offer", "explode(array(source, target)) AS node"
    )
    labels = candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    # One step of pointer jumping roughly halves the number of iterations.
    return relabel(labels, "component", labels)
