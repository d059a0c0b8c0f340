"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id reachable from it: ``id``, ``component``.

    ``links`` holds pairs of long ids ``a`` and ``b`` in any order; repeated
    links and links to oneself do no harm, and no link gives no row.  Every
    node's neighbours are tied to the smallest of them, over larger and over
    smaller neighbours in turn, until only stars are left.  The number of
    rounds grows with the logarithm of the longest path.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        # A forest of stars: every id points to one centre, and no centre points on.
        centres = links.groupBy("a").agg(F.min("b").alias("b"), F.count("*").alias("n"))
        untidy = centres.filter("n > 1").select("a").union(
            links.select(F.col("b").alias("a")).distinct().join(centres.select("a"), "a", "left_semi"))
        if untidy.isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(links.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", "m")).distinct(), "links")
