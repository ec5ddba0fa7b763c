"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: ``links`` (high, low) with high > low, and no repeats.

    The large-star step hangs every larger neighbour of a node on the node's
    smallest neighbour; the small-star step then hangs its smaller ones there.
    Both keep the components as they are.
    """
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    hung = (
        both.join(least, "node").where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    )
    least = hung.groupBy("high").agg(F.min("low").alias("least"))
    return (
        hung.join(least, "high")
        .select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
        )).alias("link"))
        .select("link.*").where("high > low").distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` holds pairs of long ids in either order; repeats, self links and
    rows with a null are allowed and add nothing. Returns (node, component) for
    the nodes of links between two different nodes; no links give no rows. Ids
    and links stay in Spark; only the row count and a checksum reach the driver.
    """
    links = checkpointed(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(f"high > low AND {left} IS NOT NULL AND {right} IS NOT NULL").distinct()
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, links = now, checkpointed(_stars(links))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
