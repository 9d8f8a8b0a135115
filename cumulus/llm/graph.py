"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.sources.tables import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b longs); the component is its smallest node.

    Each round every node joins the neighbour, itself included, whose hash is
    least in that round, and links are renamed accordingly.  That shrinks any
    component by a constant factor a round, so long chains take few rounds.
    Every round is written to the shared folder, which also cuts the lineage.
    """
    links = stage(links.where("a <> b").select("a", "b"), "links")
    labels = stage(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node")), "labels")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        least = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        joined = stage(least.select(F.col("a").alias("old"), F.least("near", rank("a"))["node"].alias("new")), "joined")
        labels = labels.join(joined, labels["label"] == joined["old"], "left")
        labels = stage(labels.select("node", F.coalesce("new", "label").alias("label")), "labels")
        to = joined.select(F.col("old").alias("b"), F.col("new").alias("to"))
        links = links.join(joined, links["a"] == joined["old"]).select(F.col("new").alias("a"), "b")
        links = links.join(to, "b").select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
        links = stage(links.where("a <> b").distinct(), "links")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
