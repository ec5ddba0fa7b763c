"""Quality rules: repetition counts and divergence from normal text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.common import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Common words per language.
COMMON_WORDS = 40

# Largest Jensen-Shannon distance (0 to 1) to the nearest language, and the
# number of words from which each is judged.
MAX_CHARACTER_DISTANCE = 0.32
MIN_CHARACTER_WORDS = 40
MAX_WORD_DISTANCE = 0.45
MIN_COMMON_WORDS = 60

# Byte classes: lower case, upper case, digits, white space, full stops and
# commas, other punctuation, symbols, and bytes of non-ASCII characters.
CLASSES = 8


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 5)
    for number, members in enumerate((
        range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1), b" \t\n\v\f\r", b".,",
    )):
        classes[list(members)] = number
    classes[list(SYMBOLS)] = 6
    classes[128:] = 7
    return classes


BYTE_CLASS = _byte_classes()
BLANKS = list(b" \t\n\v\f\r")


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = 0  # words up to here are counted
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + WINDOW_WORDS - max(at, covered)
                covered = at + WINDOW_WORDS
    return len(words), len(text) - int(seen[BLANKS].sum()), int(seen[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated


class Histograms:
    """Character-class and common-word histograms of a text."""

    def __init__(self, words: Sequence[str]) -> None:
        self.place = {w.encode(): i for i, w in enumerate(words)}
        self.size = CLASSES + len(words) + 1

    def of(self, text: str | None) -> np.ndarray:
        data = (text or "").encode("utf-8", "surrogatepass")
        classes = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=CLASSES)
        # Words are looked up as they were counted, with capitals of any script lowered.
        words = (data.lower() if len(data) == len(text or "") else text.lower().encode("utf-8", "surrogatepass")).split()
        last, get = len(self.place), self.place.get
        places = np.fromiter((get(w, last) for w in words), np.int64, len(words))
        return np.concatenate([classes, np.bincount(places, minlength=last + 1)])


def distance(histogram: np.ndarray, references: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2) to the nearest of the references."""
    total = histogram.sum()
    if not total or not len(references):
        return 0.0
    p, q = histogram / total, references / np.maximum(references.sum(axis=1, keepdims=True), 1e-300)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(terms.sum(axis=1).min() / 2, 0)))


def common_words(docs: DataFrame, words: int = COMMON_WORDS) -> list[str]:
    """The most frequent words of each language over all of its documents."""
    counted = docs.where("lang IS NOT NULL").select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''").groupBy("lang", "word").count()
    best = Window.partitionBy("lang").orderBy(F.col("count").desc(), "word")
    top = counted.withColumn("n", F.row_number().over(best)).where(F.col("n") <= words)
    return sorted({r.word for r in top.select("word").collect()})


def references(docs: DataFrame, words: Sequence[str]) -> dict[str, np.ndarray]:
    """Each language's histogram, summed over all of its documents."""
    histograms = Histograms(words)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = histograms.of(text.as_py())
                totals[lang] = totals[lang] + found if lang in totals else found
        for lang, total in totals.items():
            yield pa.record_batch([pa.array([lang] * len(total)), pa.array(np.arange(len(total))), pa.array(total)], names=["lang", "place", "n"])

    rows = docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(add, "lang string, place long, n long")
    found: dict[str, np.ndarray] = {}
    for r in rows.groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        found.setdefault(r.lang, np.zeros(histograms.size))[r.place] = r.n
    return found


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document with its counts, distances and verdict.

    ``base_failed`` marks texts under ten words or with over 20% of their words
    in repeated five-word windows. The others are kept if their character
    classes and common words are distributed like those of some language of the
    collection; short texts are not held against it. Null texts count as empty
    and documents without a language add to no reference. Rows that repeat an id
    are judged each by its own text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    words = common_words(rows)
    known = references(rows, words)
    histograms = Histograms(words)
    table = np.array([known[k] for k in sorted(known)]).reshape(len(known), histograms.size)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance", "word_distance"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py()
                histogram = histograms.of(text)
                found.append((*base_counts(text), distance(histogram[:CLASSES], table[:, :CLASSES]), distance(histogram[CLASSES:], table[:, CLASSES:])))
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, pa.int64() if i < 5 else pa.float64()) for i, c in enumerate(columns))], names=["id", *names]
            )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{n} {'long' if i < 5 else 'double'}" for i, n in enumerate(names))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    odd = ((F.col("n_words") >= MIN_CHARACTER_WORDS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)) | (
        (F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    return rows.select("id", "text").mapInArrow(score, schema).select(
        F.col("id").alias(id_col), *names, failed.alias("base_failed"), (~failed & ~odd).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    found = judge(read_table(spark, data_dir, "documents"))
    return found.select(*[c for c in found.columns if not c.endswith("_distance")], "character_distance", "word_distance")
