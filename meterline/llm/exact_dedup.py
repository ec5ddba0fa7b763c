"""Exact duplicates by sorting the content itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.common import SPACES, checkpointed, read_table, spread

# Copies of one text are sorted in up to this many places, so that a text held
# by a large share of all rows is not one task's work.
PLACES = 32

# Bytes of the text that the sampled splitters compare; what is equal so far is
# told apart by the digest. Splitters pass the driver, so they must be short.
SPLITTER_CHARS = 48


def _sorted_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as ``row``, with their rank among equal texts of the same place.

    Sampled splitters range-partition the normalised text; each partition is
    sorted externally, which puts equal texts side by side, and a rank starts
    anew wherever the whole text differs from its neighbour's.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACES, " ")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("norm"), spread(F.col(id_col), PLACES).alias("place")
    ).select(
        "*", F.substring("norm", 1, SPLITTER_CHARS).alias("start"), F.sha2("norm", 256).alias("digest")
    )
    place = ["start", "digest", "place"]
    equal = Window.partitionBy(*place, "norm").orderBy(F.col("id").asc_nulls_last())
    return rows.repartitionByRange(*place).select(
        "*", F.row_number().over(equal).alias("rank"), F.first("id").over(equal).alias("first_id")
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they match after every run of ASCII white space is
    replaced by one space; a null text counts as empty. ``keep_id`` is the
    smallest id of the group, ``kept`` marks its row. Where rows repeat an id,
    one of them is kept; a null id stands for its text only if no row with an id
    has it. No rows give no rows. Other columns are ignored.
    """
    # The texts are sorted once; only ids and digests go on from here.
    copies = checkpointed(
        _sorted_copies(docs.select(id_col, text_col), id_col, text_col).select("id", "digest", "place", "rank", "first_id")
    )
    # One row per text and place: at most PLACES rows per text meet here.
    text = Window.partitionBy("digest")
    least = F.first("place").over(text.orderBy(F.col("place_id").asc_nulls_last(), "place"))
    heads = copies.groupBy("digest", "place").agg(F.min("first_id").alias("place_id"), F.count("*").alias("n")).select(
        "digest", "place", F.min("place_id").over(text).alias("keep_id"),
        F.sum("n").over(text).alias("group_size"), (least == F.col("place")).alias("keeps"),
    )
    return copies.join(heads, ["digest", "place"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("keeps") & (F.col("rank") == 1)).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with every text once: the row with the smallest id stays.

    All columns and the text as given are kept; equality, nulls and repeated
    ids are as in ``duplicate_groups``.
    """
    text = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(), "place")
    return (
        _sorted_copies(docs, id_col, text_col).where("rank = 1").select("row", "id", "digest", "place")
        .withColumn("rank", F.row_number().over(text)).where("rank = 1").select("row.*")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


# The same result for DuckDB, over a view named documents.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
