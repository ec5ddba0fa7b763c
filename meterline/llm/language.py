"""Language identification with segmentation-marginalised unigram models."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from sentencepiece import SentencePieceProcessor

from meterline.llm.common import checkpointed, read_table

# Labelled documents of each language that the model is fitted on, at most.
TRAINING_ROWS = 3_000

ROUNDS = 3

# Longer runs of letters are scored in parts of this length.
WORD_LETTERS = 24

UNKNOWN = "und"

WORDS = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}")

# Words whose scores a Python worker remembers between texts.
REMEMBERED = 400_000


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    text = text.lower()
    found = WORDS.findall(text)
    letters = "".join(found)
    if not letters or letters.isalpha():
        return found
    # Python takes fractions, powers and Roman numerals for parts of words, though they are numbers.
    for number in {c for c in letters if not c.isalpha()}:
        text = text.replace(number, " ")
    return WORDS.findall(text)


def read_pieces(model_file: str) -> list[str]:
    """The vocabulary's pieces; a word's first one starts with U+2581."""
    model = SentencePieceProcessor(model_file=model_file)
    return [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


class Segmenter:
    """All ways to cut words into vocabulary pieces, for many words at once.

    ``probability`` has one row per piece and one column per language, then a
    row for a letter that the vocabulary lacks and a row of zeros for longer
    strings that it lacks.
    """

    def __init__(self, pieces: Sequence[str]) -> None:
        self.ids = {p: i for i, p in enumerate(pieces)}
        self.size = len(pieces) + 2
        self.longest = max(map(len, pieces), default=1)

    def uniform(self, languages: int) -> np.ndarray:
        table = np.full((self.size, languages), 1 / self.size)
        table[-1] = 0
        return table

    def lattices(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, dict[tuple[int, int], np.ndarray]]]:
        """Words of one length, by position, with the piece id of each span."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        letter, nothing, get = self.size - 2, self.size - 1, self.ids.get
        for length, members in by_length.items():
            marked = ["▁" + words[i] for i in members]
            # The word mark belongs to the first piece, so spans start at 0 or after it.
            spans = {
                (a, b): np.fromiter((get(w[a:b], letter if b - max(a, 1) == 1 else nothing) for w in marked), np.int32, len(marked))
                for b in range(2, length + 2) for a in (0, *range(2, b)) if b - a <= self.longest or b - max(a, 1) == 1
            }
            yield np.array(members), spans

    def likelihoods(self, words: Sequence[str], probability: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language, over all its cuts."""
        out = np.empty((len(words), probability.shape[1]))
        for members, spans in self.lattices(words):
            out[members] = np.log(self._forward(spans, probability)[-1])
        return out

    @staticmethod
    def _forward(spans: dict[tuple[int, int], np.ndarray], probability: np.ndarray) -> list[np.ndarray]:
        end = max(b for _, b in spans)
        sums: list[np.ndarray] = [np.float64(1)] + [np.float64(0)] * end
        for (a, b), ids in spans.items():
            sums[b] = sums[b] + sums[a] * probability[ids]
        return sums

    def expected(self, words: Sequence[str], counts: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Expected uses of each piece per language, given counts per word."""
        totals = np.zeros_like(probability)
        for members, spans in self.lattices(words):
            forward = self._forward(spans, probability)
            end = len(forward) - 1
            backward: list[np.ndarray] = [np.float64(0)] * end + [np.float64(1)]
            for (a, b), ids in reversed(spans.items()):
                backward[a] = backward[a] + backward[b] * probability[ids]
            weight = counts[members] / forward[-1]
            for (a, b), ids in spans.items():
                uses = weight * forward[a] * probability[ids] * backward[b]
                for k in range(probability.shape[1]):
                    totals[:, k] += np.bincount(ids, uses[:, k], minlength=self.size)
        return totals


def train(labelled: DataFrame, pieces: Sequence[str], training_rows: int = TRAINING_ROWS, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """Fit piece probabilities per language from (id, text, lang) rows.

    At most ``training_rows`` documents of a language count, chosen by a hash of
    the id. Their word counts stay in Spark; each round brings back the expected
    uses of every piece, which the vocabulary bounds.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("id", "lang").withColumn("n", F.row_number().over(order))
    chosen = chosen.where(F.col("n") <= training_rows).select(F.col("id").alias("chosen")).distinct()
    rows = labelled.where("lang IS NOT NULL").join(chosen, F.col("id") == F.col("chosen"), "left_semi").select("lang", "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, n = np.unique(words_of(text.as_py() or ""), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array(words.tolist(), pa.string()), pa.array(n)], names=["lang", "word", "n"])

    words = checkpointed(rows.mapInArrow(split, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = [r.lang for r in words.select("lang").distinct().orderBy("lang").collect()]
    segmenter = Segmenter(pieces)
    probability = segmenter.uniform(len(languages))
    for _ in range(rounds if languages else 0):
        table = words.sparkSession.sparkContext.broadcast(probability)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros_like(table.value)
            for batch in batches:
                column = np.array([languages.index(x) for x in batch.column(0).to_pylist()], int)
                counts = np.zeros((len(batch), len(languages)))
                counts[np.arange(len(batch)), column] = batch.column(2).to_numpy()
                totals += segmenter.expected(batch.column(1).to_pylist(), counts, table.value)
            piece, lang = np.nonzero(totals)
            yield pa.record_batch([pa.array(piece), pa.array(lang), pa.array(totals[piece, lang])], names=["piece", "lang", "uses"])

        uses = words.mapInArrow(count, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas()
        totals = np.full(probability.shape, 0.1)
        totals[-1] = 0
        totals[uses["piece"], uses["lang"]] += uses["uses"]
        probability = totals / totals.sum(axis=0)
    return languages, probability


def identify(docs: DataFrame, pieces: Sequence[str], languages: Sequence[str], probability: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) per document, from its whole text alone.

    The likeliest language under equal priors, with its posterior probability.
    A null text, one without a letter, or a model without languages gives
    ``und`` with score 0. Case, digits and punctuation do not count.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast((Segmenter(pieces), probability))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, table = model.value
        known: dict[str, int] = {}
        scores = np.empty((0, len(languages)))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [words_of(t.as_py() or "") for t in part.column(1)]
                if len(known) > REMEMBERED:
                    known, scores = {}, scores[:0]
                new = list(set().union(*texts).difference(known))
                if new and len(languages):
                    scores = np.concatenate([scores, segmenter.likelihoods(new, table)])
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                langs, sure = [], []
                for words in texts:
                    if not words or not len(languages):
                        langs.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    langs.append(languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.record_batch([part.column(0), pa.array(langs, pa.string()), pa.array(sure, pa.float64())], names=["id", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out."""
    docs = read_table(spark, data_dir, "documents")
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"), pieces)
    return identify(docs, pieces, *model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
