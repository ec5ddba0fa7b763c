"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import checkpointed, read_table, with_position

# Hash buckets of words and word pairs.
BUCKETS = 1 << 16

# Labelled good documents that the target model is fitted on, at most.
TARGET_ROWS = 20_000

# Occurrences that a bucket needs before the target model can tell: so many are
# taken to be as frequent in good texts as in all.
PRIOR_COUNT = 60

# What good texts lose per feature because the target was not fitted on them.
UNSEEN = 0.03

# Strength of the Gumbel noise; 0 takes the highest ratios.
TEMPERATURE = 0.1

# A document counts as fitting the target unless the raw model explains it
# better by more than this (in log-likelihood); short texts say little.
BENEFIT = 2.0

WORDS = re.compile(r"\w+|[^\w\s]+")
_numbers: dict[str, int] = {}


def features(text: str | None) -> np.ndarray:
    """Hash buckets of a text's words, symbol runs and neighbouring pairs.

    A word equal to the one before it counts as one common repeat mark, so that
    repetition is seen whatever the word.
    """
    found = WORDS.findall(text or "")
    if not found:
        return np.empty(0, np.int64)
    if len(_numbers) > 300_000:
        _numbers.clear()
    for w in set(found).difference(_numbers):
        _numbers[w] = crc32(w.encode("utf-8", "surrogatepass"))
    words = np.fromiter(map(_numbers.__getitem__, found), np.int64, len(found))
    words[1:][words[1:] == words[:-1]] = 1
    return np.concatenate([words, (words[:-1] * 31 + words[1:] * 17 + 7) >> 3]) % BUCKETS


def _counts(docs: DataFrame) -> DataFrame:
    """Bucket counts (bucket, target, raw) over (text, target) rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [features(t.as_py()) for t in part.column(0)]
                totals[1] += np.bincount(np.concatenate(found), minlength=BUCKETS)
                good = [f for f, is_good in zip(found, part.column(1).to_pylist()) if is_good]
                if good:
                    totals[0] += np.bincount(np.concatenate(good), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])], names=["bucket", "target", "raw"])

    return docs.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket").agg(
        F.sum("target").alias("target"), F.sum("raw").alias("raw")
    )


def log_ratios(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_rows: int = TARGET_ROWS) -> DataFrame:
    """(id, log_ratio): log-likelihood under the target model minus the raw one.

    The raw model counts every document, the target model those labelled good
    (at most ``target_rows``, chosen by a hash). Each bucket is smoothed towards the
    raw model, so what the target never shows weighs against a text only as far
    as the target is large enough to tell, and few labels reject little.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("__good")).distinct()
    good = F.broadcast(good.orderBy(F.xxhash64("__good"), "__good").limit(target_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    table = _counts(rows.join(good, rows["id"] == good["__good"], "left").select("text", F.col("__good").isNotNull().alias("target"))).toPandas()
    target, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    target[table["bucket"]], raw[table["bucket"]] = table["target"], table["raw"]
    p_raw = (raw + 1) / (raw.sum() + BUCKETS)
    ratio = (target + PRIOR_COUNT) / (target.sum() * p_raw + PRIOR_COUNT)
    weights = docs.sparkSession.sparkContext.broadcast(np.log(ratio) + UNSEEN)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.fromiter((weights.value[features(t.as_py())].sum() for t in batch.column(1)), float, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(sums)], names=["id", "log_ratio"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, log_ratio double")


def resample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    target_rows: int = TARGET_ROWS, temperature: float = TEMPERATURE, benefit: float = BENEFIT, size: int | None = None,
) -> DataFrame:
    """One row per document: log_ratio, its noisy score, and whether it is kept.

    ``size`` documents are drawn: those with the highest ``log_ratio`` plus Gumbel
    noise times ``temperature``. At temperature 1 that is a draw without replacement
    in proportion to the importance; lower ones favour the most important. Without a
    size, as many are drawn as fit the target model, that is, have a ``log_ratio``
    above ``-benefit``. The noise follows from the id, so reruns agree. Texts without words have ratio 0
    and are kept, as nothing speaks against them; so is everything when no
    document is labelled good. Rows that repeat an id are judged each by its
    own text.
    """
    ratios = checkpointed(log_ratios(docs, labels, id_col, text_col, target_rows))  # ranking reads it twice
    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = with_position(
        ratios.withColumn("score", F.col("log_ratio") - temperature * F.log(-F.log(uniform))),
        F.col("score").desc(), F.col("id"),
    )
    drawn = scored.where(F.col("log_ratio") > -benefit).count() if size is None else size
    return scored.select(F.col("id").alias(id_col), "log_ratio", "score", (F.col("position") < drawn).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The documents that ``resample`` keeps, as they are. Null ids are dropped."""
    kept = resample(docs, labels, id_col, **options).where("kept").select(F.col(id_col).alias("__kept")).distinct()
    return docs.join(kept, docs[id_col] == kept["__kept"], "left_semi")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's importance and whether the quality sample keeps it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
