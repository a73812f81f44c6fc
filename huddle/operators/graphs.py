"""Which nodes of a graph hang together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.session import stored


def connected(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b) the smallest node it is connected with: node, root.

    Every node points to a smaller one or to itself. In each round a node, and the one it points to, turn to
    the smallest second-next node that a neighbour knows of, and pointers are cut short. So even a
    long chain is done in about as many rounds as its length has binary digits. All rows stay in Spark,
    and each round is written to the shared folder.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")), "roots")
    while True:
        above = roots.select(F.col("node").alias("at"), F.col("root").alias("top"))
        known = roots.join(above, F.col("root") == F.col("at")).drop("at")
        heard = (both.join(known.select("node", "top"), F.col("b") == F.col("node"))
                 .groupBy("a").agg(F.min("top").alias("near")))
        told = known.join(heard, F.col("node") == F.col("a"))
        turns = F.explode(F.array(
            F.struct("node", F.least("top", "near").alias("root"), F.col("root").alias("old")),
            F.struct(F.col("root").alias("node"), F.col("near").alias("root"), F.lit(None).alias("old"))))
        turned = stored(told.select(turns.alias("turn")).groupBy(F.col("turn.node").alias("node")).agg(
            F.min("turn.root").alias("root"), F.max("turn.old").alias("old")), "roots")
        roots = turned.select("node", "root")
        if turned.where("old != root").isEmpty():
            return roots
