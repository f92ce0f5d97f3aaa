"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import written


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is
    named by its smallest node.

    Large-star and small-star steps take turns: each node hangs its larger
    (then its smaller) neighbours on the smallest one it sees, until every
    component is a star.  The number of rounds grows with the logarithm of
    the longest path.  Smallest neighbours come from partial aggregates and
    go back by an equi-join, whose hot keys adaptive execution can split, so
    no node's links are gathered in one place.  Each round is written to the
    shared folder.  Self-links and nulls are left out.
    """
    stars = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), name)
    fingerprint = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    seen = stars.agg(*fingerprint).first()
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("s"))
                 .select(F.col("s.b").alias("a"), F.col("s.least").alias("b")).filter("a > b").distinct())
        stars = written(small, name)
        state = stars.agg(*fingerprint).first()
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
