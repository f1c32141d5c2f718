"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterhours.session import checkpoint_root


def _lowest(links: DataFrame, whole: bool) -> DataFrame:
    """Tie each node's neighbours to the lowest node around it: the higher ones, or the lower ones and itself."""
    if whole:
        links = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
    tied = links.join(around, F.col("a") == F.col("node"))
    if whole:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(around.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return tied.where("a > b").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Per linked node: ``node`` and ``component``, the lowest node that a chain of links leads to.

    Links are rewired in turns, by large and small stars: every node passes its neighbours on to
    the lowest node it knows.  The number of turns grows with the logarithm of the number of nodes, not
    with the length of chains.  Each turn is checkpointed on shared storage.  A link of a node with
    itself names a node without ties; nodes must not be null.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    single = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    pairs, mark = pairs.where("a > b").distinct().checkpoint(), None
    while True:
        pairs = _lowest(_lowest(pairs, whole=True), whole=False).checkpoint()
        # Rewiring is done when a turn gives back the same links.
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == mark:
            break
        mark = now
    top = pairs.select(F.col("a").alias("__a"), F.col("b").alias("__b"))
    return single.join(top, F.col("node") == F.col("__a"), "left").select("node", F.coalesce("__b", "node").alias("component"))
