"""Merkle manifest of a dataset: one digest for all rows, and a proof for each."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.common import read_table, staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Nodes under one parent, levels that one block folds, nodes of such a block, and
# characters of a digest.
RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS
HEX = 64


def row_digest(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) over all fields, each led by its length in bytes; a null is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _placed(nodes: DataFrame, group: Column, *order: Column) -> DataFrame:
    """Add each row's ``tree`` (one per value of ``group``, numbered in its
    order), its ``place`` there from 0 on, and ``size``, the rows of the tree.

    Rows are range-partitioned and sorted, so a tree with most of the rows is
    spread over many tasks. Only row counts per tree and partition meet.
    """
    rows = staged(
        nodes.withColumn("group", group).repartitionByRange("group", *order).sortWithinPartitions("group", *order)
        .withColumn("row", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("group")
    runs = rows.groupBy("part", "group").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        F.col("part").alias("p"), F.col("group").alias("g"), F.min("first").over(tree).alias("tree"), F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
    )
    return rows.join(runs, (F.col("part") == F.col("p")) & F.col("group").eqNullSafe(F.col("g"))).withColumn(
        "place", F.col("row") + F.col("shift")
    ).drop("part", "group", "row", "p", "g", "shift")


def _parents(level: Column) -> Column:
    """The next level of a block: every run of digests hashed, as one hex string."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (RUN * HEX)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * (RUN * HEX) + 1, F.lit(RUN * HEX)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes, each with its levels as hex strings and its ``top``.

    A tree is folded until one node remains, so small trees have fewer levels.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "place", "size")]
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", *rest))).alias("members")
    ).withColumn("level0", F.array_join("members.node", "").cast("binary"))
    for k in range(1, LEVELS + 1):
        blocks = blocks.withColumn(f"level{k}", F.when(F.col("size") > RUN ** (k - 1), _parents(F.col(f"level{k - 1}"))))
    return blocks.withColumn("top", F.coalesce(*(f"level{k}" for k in range(LEVELS, -1, -1))).cast("string")).drop(f"level{LEVELS}")


def _siblings(place: Column) -> Column:
    """What flanks a node and its ancestors in their runs, for each level of the block."""
    found = []
    for k in range(LEVELS):
        node = (F.floor(place / RUN**k) % RUN ** (LEVELS - k)).cast("int")
        level, first = F.col(f"level{k}"), node - node % RUN
        found.append(F.when(F.col("size") > RUN**k, F.struct(
            F.substring(level, first * HEX + 1, (node - first) * HEX).cast("string").alias("left"),
            F.substring(level, (node + 1) * HEX + 1, (first + RUN - 1 - node) * HEX).cast("string").alias("right"),
        )))
    return F.array_compact(F.array(*found))


def _fold(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every tier, from the nodes up, and each ``tree`` with its root as ``node``."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tiers = [_blocks(nodes)]
    while True:
        tops = staged(tiers[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")
        ))
        if largest <= BLOCK:
            return tiers, tops.select("tree", "node")
        largest = -(-largest // BLOCK)
        tiers.append(_blocks(tops))


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand ``path`` and the other columns of ``above`` (one row per tree) down to
    all nodes, adding the siblings of each level on the way."""
    given = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("place", F.lit(0))
    for blocks in reversed(tiers):
        up = above.select(F.col("tree").alias("t"), F.col("place").alias("b"), *given, "path")
        nodes = F.transform("members", lambda m: F.struct(m.alias("node"), F.concat(_siblings(m["place"]), F.col("path")).alias("path")))
        above = blocks.join(up, (F.col("tree") == F.col("t")) & (F.col("block") == F.col("b"))).select(
            "tree", *given, F.inline(nodes)
        ).select("tree", *given, "node.*", "path")
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", group_col: str = "lang", carry: Sequence[str] = (),
) -> DataFrame:
    """One row per document: ``leaf``, ``subroot``, ``root`` and its ``path``.

    A leaf is the digest of the document's ``fields``. The leaves of a group, by
    id, are hashed in runs of eight until one node remains, the group's subroot;
    subroots, by group, give the root in the same way. A lone node is its own root.
    ``path`` holds the hex digests to the ``left`` and ``right`` of the leaf and
    of each ancestor, so ``folded(leaf, path)`` proves that a row belongs to
    the root without any other row.

    Nulls are told apart from empty texts and come first as id or group. Rows with
    one id stand in the order of their digests; equal rows are leaves of their
    own. No rows give no rows. ``carry`` names columns to hand through.
    """
    # Texts are read and hashed once; from here on rows are slim.
    leaves = staged(docs.select(
        F.struct(F.col(id_col).alias("id"), *carry).alias("doc"), F.col(group_col).alias("kind"), row_digest(*(F.col(f) for f in fields)).alias("node")
    ))
    tiers, subroots = _fold(_placed(leaves, F.col("kind"), F.col("doc.id"), F.col("node")).drop("kind"))
    top_tiers, roots = _fold(_placed(subroots.withColumnRenamed("tree", "below"), F.lit(0), F.col("below")))
    top = _descend(top_tiers, roots.select("tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path")))
    rows = _descend(tiers, top.select(F.col("below").alias("tree"), F.col("node").alias("subroot"), "root", "path"))
    return rows.select(F.col("doc.id").alias(id_col), *(f"doc.{c}" for c in carry), F.col("node").alias("leaf"), "subroot", "root", "path")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and a check that their proofs expose changes.

    A third of the documents, chosen by the checksum of their ids, are checked as
    if someone had lower-cased their text; ``verified`` tells whether the proof
    still leads to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = row_digest(*(text if f == "text" else F.col(f) for f in FIELDS))
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = manifest(docs.withColumn("altered", F.when(chosen, altered)), carry=["altered"])
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return found.withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
