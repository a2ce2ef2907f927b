"""Connected components of an edge list, as iterated DataFrame joins.

Alternating large-star and small-star steps: links are kept as (node, lower
neighbour).  A large-star step hangs a node's higher neighbours on the least node
it knows, a small-star step does the same with its lower neighbours.  Components
never change, and the links end as one star per component.  The number of rounds
grows with the logarithm of the longest chain.  Every half round is written to the
shared checkpoint folder and read back, so plans and size estimates do not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formfold.session import Stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node that an edge links to another node;
    ``component`` is the least node of its component.

    Runs until a round changes nothing, however many rounds that takes.  Edges
    with a null end and edges from a node to itself link nothing.
    """
    store = Stored(edges.sparkSession, "components")
    links = store(edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("low"))
                  .where(F.col(src).isNotNull() & F.col(dst).isNotNull()
                         & (F.col(src) != F.col(dst))).distinct())
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = store(_small_star(store(_large_star(links))))
        store.drop_before(2)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low")),
                           F.sum(F.xxhash64("low", "node").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's higher neighbours move to the least node of its neighbourhood."""
    least = (links.select(F.col("low").alias("at"), F.col("low").alias("seen"))
             .unionByName(links.select(F.col("node").alias("at"), F.col("low").alias("seen")))
             .groupBy("at").agg(F.min("seen").alias("least")))
    return (links.join(least, links["low"] == least["at"])
            .select("node", F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its lower neighbours move to the least of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(least, "node").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def linked_by_shared_key(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every node to the least node sharing a key with it.

    A star per key instead of all pairs: a key held by n nodes gives n - 1
    edges, and the least node per key comes from a partial aggregation, so a
    key held by a third of all rows is summed per task before the shuffle.
    """
    pairs = rows.select(key, node).where(F.col(key).isNotNull() & F.col(node).isNotNull()) \
        .distinct()
    roots = pairs.groupBy(key).agg(F.min(node).alias("_root"), F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= 2)
    return (pairs.join(roots, key)
            .where(F.col(node) != F.col("_root"))
            .select(F.col(node).alias("src"), F.col("_root").alias("dst"))
            .distinct())


def duplicate_upload_groups(orders: DataFrame) -> DataFrame:
    """Files linked, directly or through other files, by sharing order numbers."""
    edges = linked_by_shared_key(orders, "source_file", "ro_number")
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component")
            .select(F.col("node").alias("source_file"), F.col("component").alias("group_id"),
                    "group_size"))
