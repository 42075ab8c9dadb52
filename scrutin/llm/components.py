"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that a link names; a component is its smallest node.

    ``links`` has two columns of one orderable type. Each round hangs the larger
    neighbours of a node, then the smaller ones, on the smallest neighbour
    (Kiveris et al., 2014), until every component is a star. Minima are
    pre-aggregated before the shuffle, and a node with many links meets its minimum in a
    join, which adaptive execution can split. Rows with a null and self-links are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = materialize(edges.distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min(F.least("node", "to")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to")
        )
        edges = materialize(small.distinct())
        # the edge set no longer changes once every component is a star
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select("node", F.col("to").alias("component")).unionByName(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        state = seen
