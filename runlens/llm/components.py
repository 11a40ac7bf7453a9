"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected with) for every linked node.

    ``links`` holds two columns of one ordered type.  Each round hangs a
    node's greater neighbours, then its lesser ones, onto the least of them
    all, until every component is a star around its least node; the number of
    rounds grows with the logarithm of the longest path.  Links are kept as a
    table throughout, and a node's neighbours are only ever aggregated, never
    gathered.  Links of a node with itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter(
        "node != root").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        hung = both.join(least, "node").filter("root > node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        links = hung.join(least, "node").select(
            F.explode(F.array(F.struct(F.col("node"), F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
            .alias("link")).select("link.*").filter("node != root").distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            return links
