"""Connected components of an edge table, for graphs of any size.

Alternates two steps until the edges stop changing. The large step links
every larger neighbour of a node to the smallest node around it; the small
step does the same for the node and its smaller neighbours. Both keep the
components and shorten paths, so long chains end in a logarithmic number of
rounds whatever the order of their ids. At the end every node is linked to
the smallest node of its component.

Each round commits its edges once as Parquet in the shared folder and reads them
back. That cuts the lineage, survives lost executors and gives the planner true
sizes. All rounds' tables are deleted at the end. Neighbourhood minima are
partially aggregated. In large graphs they are written before they are joined,
because adaptive execution splits a node with very many links only then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.sources.store import new_location, scratch_folder, write_parquet


#: From so many edges on, neighbourhood minima are written first.
MANY_EDGES = 1_000_000


def _star(links: DataFrame, folder: str, small: bool, many: bool) -> DataFrame:
    """One step over ``(u, v)`` rows, each meaning that ``v`` is a neighbour of ``u``."""
    lowest = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    if many:
        lowest = write_parquet(lowest, f"{folder}-low")
    joined = links.join(lowest, "u")
    if small:
        # u itself and its smaller neighbours move to the smallest of them.
        pairs = joined.select(F.explode(F.array("u", "v")).alias("v"), F.col("low").alias("u"))
    else:
        pairs = joined.where(F.col("v") > F.col("u")).select("v", F.col("low").alias("u"))
    return write_parquet(pairs.where(F.col("v") != F.col("u")).select("v", "u").distinct(), folder)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Rows with a null end are ignored. A node whose only edges are to itself is
    its own component. An empty edge table gives an empty result.
    """
    spark = edges.sparkSession
    given = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    with scratch_folder(spark, "components") as folder:
        start = write_parquet(
            given.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), f"{folder}/start"
        )
        loops = start.where("u = v").select("v")
        current, state, rounds = start.where("u <> v"), None, 0
        while True:
            seen = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
            if seen[0] == 0 or seen == state:
                break
            state, rounds = seen, rounds + 1
            both = current.select("u", "v").union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
            many = seen[0] >= MANY_EDGES
            large = _star(both, f"{folder}/large-{rounds}", small=False, many=many)
            turned = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
            current = _star(turned, f"{folder}/small-{rounds}", small=True, many=many)
        members = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
        roots = current.select(F.col("u").alias("node"), F.col("u").alias("component"))
        alone = loops.select(F.col("v").alias("node"), F.col("v").alias("component"))
        return write_parquet(
            members.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component")),
            new_location(spark, "component-members"),
        )
