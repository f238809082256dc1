"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import written


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, self-links and null
    ends do not matter.  Returns ``node, component`` for every node with a link to another.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    the smallest node it sees, then its smaller neighbours.  Both keep the graph connected,
    and it ends as one star per component after a number of rounds that grows with the
    logarithm of the graph's size.  No node's neighbours are gathered in one place: the
    minimum is a grouped aggregate and joins hand it out.
    """
    cur = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "component-links")
    state = _state(cur)
    while True:
        both = cur.union(cur.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = written(large, "component-links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        nxt = written(small.select("a", F.col("m").alias("b"))
                      .union(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
                      .where("a <> b").distinct(), "component-links")
        new = _state(nxt)
        if new == state:
            return nxt.select(F.col("a").alias("node"), F.col("b").alias("component"))
        cur, state = nxt, new
