"""From raw documents to packed training sequences, stage by stage.

``run`` hands the documents to each stage in turn. What a stage returns is
written as Parquet to the shared checkpoint folder and read again by the next,
so a lost executor costs at most one stage.

A null text counts as empty in every stage. The quality sample drops documents
without an id and judges rows that repeat one together; copies of a row are dropped
as exact duplicates. Documents without words are no part of the mix. No rows give no
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import exact_dedup, mixing, packing, quality_model, simhash
from meterline.llm.common import read_table, staged


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality sample leaves out."""
    return quality_model.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each text once."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, leave out and order documents by the curriculum of their sources."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
