"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Sorting a tree's paths makes the leaves with the longest common prefix adjacent. All trees are
sorted in one range shuffle, which splits even a very large region (LSH bucket) into equal-sized
partitions. Each leaf then uses a prefix just long enough to leave a few neighbours: the region alone
if it is sparse, and a longer prefix if it is dense. The number of candidates is therefore linear in
the number of nodes, and `undecided_nodes` returns the nodes that may have missed a neighbour.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    collect_list,
    explode,
    flatten,
    inline,
    sort_array,
    struct,
)

from tagferry.llm.batches import build_struct_lists
from tagferry.llm.minhash import BRANCH_LEVELS
from tagferry.operators.joins import lookup_join
from tagferry.runtime.scratch import materialize
from tagferry.runtime.shipping import distribute_package

# Maximum number of nearest neighbours emitted as candidates per node.
NEIGHBOURS = 3

_LEAF_SCHEMA = """
    node bigint, region bigint, is_crowded boolean, nearest int,
    neighbours array<struct<prefix: int, node: bigint>>
"""


@dataclass(frozen=True)
class Forest:
    """The neighbours of each node that shares a region, aggregated across all trees.

    Attributes:
        nodes: one row per `node`, with its nearest `neighbours`, its `centrality`, and the
            `open_regions` where it may have more neighbours than it emits as candidates.
    """

    nodes: DataFrame

    @classmethod
    def grow(cls, sketches: DataFrame) -> "Forest":
        """Build the forest from `(node, paths)` rows by sorting and scanning the leaves."""
        distribute_package(sketches.sparkSession)
        sort_keys = "region", "branch", "node"
        leaves = sketches.select("node", inline("paths")).repartitionByRange(*sort_keys)
        leaf_neighbours = leaves.sortWithinPartitions(*sort_keys).mapInArrow(
            _find_leaf_neighbours, _LEAF_SCHEMA
        )
        nearest_first = sort_array(flatten(collect_list("neighbours")), asc=False)
        node_neighbours = leaf_neighbours.groupBy("node").agg(
            array_distinct(nearest_first["node"]).alias("company"),
            F.sum("nearest").alias("centrality"),
            bool_or("is_crowded").alias("is_crowded"),
            collect_list("region").alias("regions"),
        )
        nodes = node_neighbours.selectExpr(
            "node",
            f"slice(company, 1, {NEIGHBOURS}) AS neighbours",
            "centrality",
            f"if(is_crowded OR size(company) > {NEIGHBOURS}, regions, array()) AS open_regions",
        )
        return cls(materialize(nodes, "forest"))

    def candidates(self) -> DataFrame:
        """Return `(source, target)` pairs linking each node to its nearest neighbours and centre.

        A node's centre is the member of its open regions that shares the longest prefixes with
        other nodes. In a cluster of near-duplicates this is the original, which is more similar to
        each copy than the copies are to each other.
        """
        members = self._open_members()
        centres = members.groupBy("region").agg(
            F.max(struct("centrality", "node")).alias("centre")
        )
        with_centres = lookup_join(members, centres, ["region"], "inner")
        centre_pairs = with_centres.groupBy("node").agg(
            F.max("centre")["node"].alias("other")
        )
        pairs = centre_pairs.union(self.nodes.select("node", explode("neighbours")))
        endpoint_exprs = (
            "least(node, other) AS source",
            "greatest(node, other) AS target",
        )
        return pairs.filter("node != other").selectExpr(*endpoint_exprs).distinct()

    def undecided_nodes(self, components: DataFrame) -> DataFrame:
        """Return the `(node, component)` rows that share an open region with another component.

        Any other two nodes in the same region are a candidate pair or already share a component.
        """
        members = self.nodes.join(components, "node").select(
            "node", "component", explode("open_regions").alias("region")
        )
        is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
        mixed_regions = members.groupBy("region").agg(is_mixed).filter("is_mixed")
        return (
            lookup_join(members, mixed_regions, ["region"], "semi")
            .select("node", "component")
            .distinct()
        )

    def _open_members(self) -> DataFrame:
        return self.nodes.select(
            "node", "centrality", explode("open_regions").alias("region")
        )


def _find_leaf_neighbours(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the neighbours of each sorted leaf, adapting the prefix depth to the region's density."""
    radius = NEIGHBOURS + 1
    offsets = np.concatenate([-np.arange(1, radius + 1), np.arange(1, radius + 1)])
    for batch in batches:
        node, region, branch = (
            batch[name].to_numpy() for name in ("node", "region", "branch")
        )
        prefix_lengths = _common_prefix_lengths(region, branch, radius)
        sorted_lengths = np.sort(prefix_lengths, axis=1)
        longest_prefix = sorted_lengths[:, -1]
        overflow_prefix = sorted_lengths[:, -radius]
        depth = np.maximum(np.minimum(overflow_prefix + 1, longest_prefix), 1)
        rows, cols = np.nonzero(prefix_lengths >= depth[:, None])
        # The first and last regions may continue in another batch.
        is_crowded = (
            (overflow_prefix > 0) | (region == region[0]) | (region == region[-1])
        )
        neighbours = build_struct_lists(
            rows,
            len(node),
            prefix=prefix_lengths[rows, cols],
            node=node[rows + offsets[cols]],
        )
        result = pa.record_batch(
            [node, region, is_crowded, longest_prefix, neighbours],
            names=["node", "region", "is_crowded", "nearest", "neighbours"],
        )
        yield result.filter(is_crowded | (longest_prefix > 0))


def _common_prefix_lengths(
    region: np.ndarray, branch: np.ndarray, radius: int
) -> np.ndarray:
    """Return common prefix lengths with leaves within `radius`; the region counts as one level."""
    differences = (
        (branch[1:] ^ branch[:-1])
        .astype(">i8")
        .view(np.uint8)
        .reshape(-1, BRANCH_LEVELS)
    )
    levels = 1 + np.logical_and.accumulate(differences == 0, axis=1).sum(
        axis=1, dtype=np.int32
    )
    adjacent = sliding_window_view(
        np.pad(levels * (region[1:] == region[:-1]), radius), 2 * radius
    )
    before = adjacent[:, radius - 1 :: -1]
    after = adjacent[:, radius:]
    return np.hstack([np.minimum.accumulate(side, axis=1) for side in (before, after)])
