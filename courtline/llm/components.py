"""Connected components of a link table, by alternating star contractions.

Every pass moves each node's neighbours to the smallest node around it, with
one grouped minimum and one join; the number of passes grows with the
logarithm of the longest chain.  A hub's links are combined before the
shuffle and its join can be split, so no task gathers a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.frames import stored

# So many links are one task's work; fewer are not worth dealing out.
LINKS_PER_TASK = 1_000_000


def _to_smallest(links: DataFrame, every_side: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them all.

    With ``every_side`` larger neighbours move, otherwise the smaller ones and
    the node itself do.
    """
    if every_side:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a")
    if every_side:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
                             ).select("link.*")
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    ``links`` has two columns of one orderable type, in any direction and with
    any repeats; links to null or to the node itself count for nothing.  Nodes
    without links are not returned.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= LINKS_PER_TASK:
            links = links.coalesce(1)
        if state == before or not state[0]:
            break
        before = state
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
