"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweek.llm.storage import staged


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), with its component's least node.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the least node it knows. Trees flatten in a number of
    rounds that grows with the logarithm of their size. A node's neighbours are only
    aggregated and joined, never gathered, so one node may have any number of them.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(edges.distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = staged(larger.distinct())
        joined = larger.join(_least_neighbour(larger), "a")
        smaller = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = staged(smaller.where("a <> b").distinct())
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


class Forest:
    """Union-find over positions, for the links found within one task."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def union(self, i: int, j: int) -> bool:
        """Joins two positions' trees under the smaller root; False if they already were one."""
        i, j = sorted((self.find(i), self.find(j)))
        self.parent[j] = i
        return i != j

    def edges(self) -> list[tuple[int, int]]:
        """A link from every position that is not a root to its root."""
        return [(i, r) for i in range(len(self.parent)) if (r := self.find(i)) != i]
