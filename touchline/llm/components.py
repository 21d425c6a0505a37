"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.workspace import shared_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: every node's larger neighbours if ``larger``,
    else every node and its smaller neighbours."""
    around = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
              if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = around.join(least, "a")
    if larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (tied.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.*").where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns ``a`` and ``b``, comparable).

    Alternates large-star and small-star steps until nothing changes, which takes a number of
    rounds logarithmic in the size of the largest component. Each round is checkpointed in the
    shared folder. Returns ``node`` and ``component`` for nodes with a link to another one.
    """
    shared_dir(links.sparkSession)
    links, before = links.where("a != b").distinct().checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
