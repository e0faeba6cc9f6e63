"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.storage import new_run_dir, write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node``, ``root``.

    ``links`` has columns ``a`` and ``b``. Every round ties the neighbours of
    a node to the smallest of them, first those above the node, then those
    below (Kiveris et al., SoCC 2014), until each component is a star. Rounds
    grow with the logarithm of the longest path, and each round's links are
    stored, so a lost executor repeats one round at most. Roots themselves are
    listed too; nodes that only link to themselves are not.
    """
    run = new_run_dir(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state, turn = write_parquet(links, f"{run}/0"), None, 0
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, turn = now, turn + 1
        both = links.union(links.select("b", "a")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        links = write_parquet(links.where("a <> b").distinct(), f"{run}/{turn}-above")
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        below = links.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = write_parquet(below.where("a <> b").distinct(), f"{run}/{turn}-below")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
