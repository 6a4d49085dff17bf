"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import shared_folder


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has two integer columns.  Self-links, repeated links and links
    with a null end are ignored; nodes without any other link do not appear.

    Every round hangs each node's larger neighbours on its smallest neighbour,
    then each node and its smaller neighbours on the smallest of them, until
    all components are stars.  A node with very many links is never gathered:
    its minimum is a partial aggregate, joined back to the links.
    """
    shared_folder(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real"))
    links = links.where("real").select("high", "low").distinct().checkpoint()
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.union(links.select("low", "high"))
        least = both.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
        outer = (both.join(least, F.col("high") == F.col("hub")).where("low > high")
                 .select(F.col("low").alias("high"), F.least("least", "hub").alias("low")).distinct())
        least = outer.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("least"))
        links = (outer.join(least, F.col("high") == F.col("hub"))
                 .select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                         F.col("least").alias("low")).distinct().checkpoint())
        before, now = now, _state(links)
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low")).distinct())
