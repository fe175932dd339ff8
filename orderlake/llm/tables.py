"""Tables that jobs write between their steps, and sets of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.storage import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, which ends its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_sets(links: DataFrame) -> DataFrame:
    """(node, root) for links (a, b): root is the smallest node that links lead to.

    In each pass every node moves to its smallest neighbour, and on to where that one moves.
    Links then join the places moved to, and those within one place go, so little is left
    after a few passes. Links and nodes stay distributed; repeated links are harmless.
    """
    a, b = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    left = written(links.select(a, b).distinct(), "links")
    roots = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("root", F.col("node"))
    while True:
        left = left.filter("a <> b")
        if left.isEmpty():
            return roots
        near = left.union(left.select("b", "a")).groupBy("a").agg(F.min("b").alias("b"))
        to = written(near.select(F.col("a").alias("root"), F.least("a", "b").alias("to")), "moves")
        moves = written(to.join(to.select(F.col("root").alias("to"), F.col("to").alias("end")), "to").select("root", "end"), "moves")
        roots = written(roots.join(moves, "root", "left").select("node", F.coalesce("end", "root").alias("root")), "roots")
        of = lambda c: moves.select(F.col("root").alias(c), F.col("end").alias(f"{c}_end"))
        moved = left.join(of("a"), "a").join(of("b"), "b").select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))
        left = written(moved.select(a, b).filter("a <> b").distinct(), "links")
