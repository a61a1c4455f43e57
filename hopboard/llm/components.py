"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopboard.session import cut_lineage


#: Links a partition holds. A table of fewer is worked on in one place, without any shuffle.
PART = 100_000


def _both(one: Column, other: Column) -> Column:
    return F.explode(F.array(one, other)).alias("link")


def _link(high: str, low: str) -> Column:
    return F.struct(F.col(high).alias("high"), F.col(low).alias("low"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _least(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that links to another; component is its smallest node.

    ``links`` holds undirected pairs of numbers in columns ``a`` and ``b``;
    repeated pairs, either direction, loops and nulls are fine. Each step hangs
    nodes under the least neighbour known so far, so a node with any number of
    links is only ever aggregated, never listed, and the steps needed grow with
    the logarithm of the longest chain. Steps are stored in the shared folder.
    """
    links = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    links = cut_lineage(links, "components")
    before = _fingerprint(links)
    while before[0]:
        links = links.coalesce(-(-before[0] // PART))
        both = links.select(_both(_link("high", "low"), _link("low", "high"))).select("link.*")
        hung = links.join(_least(both, "high", "low").withColumnRenamed("node", "low"), "low")
        hung = hung.select("high", F.least("low", "least").alias("low")).distinct()
        parents = _least(hung, "high", "low").withColumnRenamed("node", "high")
        # Every node hangs under its least neighbour, and so do the other neighbours it had.
        links = (
            hung.join(parents, "high").select(_both(_link("high", "least"), _link("low", "least"))).select("link.*")
            .where("high != low").distinct()
        )
        links = cut_lineage(links, "components")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )
