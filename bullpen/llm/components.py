"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.session import fresh_subdir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for each node of ``links(a, b)``.

    Each round first links a node's larger neighbours to the smallest node it knows, then
    its smaller ones, until every node is linked to its root alone.  A round's links are a
    written table, so lost executors cost no earlier round, and a node with very many
    neighbours only ever passes on minima.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> tuple[DataFrame, tuple]:
        folder = fresh_subdir(spark, "links")
        rows.write.parquet(folder)
        table = spark.read.parquet(folder)
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def star(directed: DataFrame, larger: bool) -> DataFrame:
        """Link each node's neighbours, of which the directed rows hold all or the smaller ones, to the smallest."""
        least = directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = directed.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        own = least.select("a", F.col("least").alias("b"))
        rest = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return rest.union(own).distinct()

    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    table, state = stored(links.where("a <> b").select(*down).distinct())
    while True:
        both = table.union(table.select(F.col("b").alias("a"), F.col("a").alias("b")))
        table, new = stored(star(star(both, True), False))
        if new == state:
            break
        state = new
    roots = table.select(F.col("b").alias("node")).distinct()
    return table.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
