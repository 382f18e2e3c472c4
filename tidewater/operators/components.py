"""Connected components: the groups that links between rows form, however long their chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node, component`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached. Each round lets
    every node pass the smallest neighbour it knows to its larger and then to
    its smaller neighbours, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. Minima are taken by partial
    aggregation, so a node with very many links isn't gathered anywhere. Links
    with a null end and links of a node to itself are ignored.
    """
    pairs = written(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                    .where("a is not null and b is not null and a <> b").distinct(), "links")
    state = None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(seen) == state or not seen[0]:
            return (pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                    .union(pairs.select("lo", "lo").distinct()))
        state = tuple(seen)
        around = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(pairs.select("lo", "hi"))
        least = around.groupBy("node").agg(F.min("other").alias("least"))
        larger = (around.where("other > node").join(least, "node")
                  .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo")).distinct())
        least = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        pairs = written(larger.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                        .union(least).distinct(), "links")
