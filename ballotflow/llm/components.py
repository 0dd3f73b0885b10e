"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotflow.tables import reliable_checkpoint

#: Links for each partition, so that few links don't make many small files.
PARTITION_LINKS = 1_000_000


def gathered(df: DataFrame) -> DataFrame:
    """``df`` materialised in the checkpoint folder and read in as few partitions as its number of rows asks for."""
    df = reliable_checkpoint(df)
    return df.coalesce(df.count() // PARTITION_LINKS + 1)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Links point from the larger to the smaller node. Each turn hangs every
    node's neighbours on the smallest of them, first its larger neighbours,
    then its smaller ones, until nothing changes: about the logarithm of the
    longest chain. Links are only ever aggregated and joined by node, so a
    node with very many links splits like any skewed join key. Links with a
    null end or of a node to itself are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v and a is not null and b is not null")
    edges, state = gathered(edges.distinct()), None
    while True:
        both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = reliable_checkpoint(
            joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        edges = edges.coalesce(now[0] // PARTITION_LINKS + 1)
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
