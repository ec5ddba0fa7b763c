"""Secrets in texts: known forms, and strings that a token vocabulary finds random."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table
from meterline.llm.tokens import CUTS

# Kinds of known form, in report order, then what the token test adds.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

# A value assigned to a telling name, of MIN_VALUE characters or more.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
MIN_VALUE = 12

# Cloud access keys of 18 characters or more and hex strings of 16 or more. Their
# runs cannot overlap, so the least length stands in the pattern.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
MIN_HEX = 16

# Part of every name that ASSIGNMENT knows.
NAME_PARTS = ("passw", "secret", "token", "key")

# Strings that the token test looks at, and the most characters per token that
# still count as random. Random letters and digits take 1.1 to 1.7 characters per
# token; words run together take over 1.9 and ordinary words over 3.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
MAX_CHARS_PER_TOKEN = 1.75

# What looks random but is no secret: upper-case or mixed-case hex digests (MD5,
# SHA-1, SHA-2), digests named by their algorithm, UUIDs, and numbers or dates.
KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|(?:md5|sha1|sha224|sha256|sha384|sha512)[-=][A-Za-z0-9+/=]+"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9TZ+/_=-]+)"
)

# Long strings are encoded in parts of this many characters, in linear time.
PART_CHARS = 1_000

Span = tuple[int, int, int]  # start, place in KINDS, end


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from a file of base64 tokens and their ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("secret-scan", pat_str=CUTS, mergeable_ranks=ranks, special_tokens={})


def chars_per_token(text: str, vocabulary: tiktoken.Encoding) -> float:
    parts = (text[i:i + PART_CHARS] for i in range(0, len(text), PART_CHARS))
    return len(text) / sum(len(vocabulary.encode_ordinary(p)) for p in parts)


def find_secrets(text: str | None, vocabulary: tiktoken.Encoding) -> list[Span]:
    """All spans of a text by start, then kind; positions count code points.

    Spans of one kind never overlap. A string that the token test finds random is
    only added where no known form lies.
    """
    text = text or ""
    found: list[Span] = []
    lowered = text.lower()
    if any(part in lowered for part in NAME_PARTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    # All other forms lie within runs without white space, and most runs are short.
    at, runs = 0, []
    for run in text.split():
        if len(run) >= MIN_HEX:
            at = text.index(run, at)
            runs.append((at, run))
            at += len(run)
    for at, run in runs:
        found += [(at + m.start(), 1, at + m.end()) for m in ACCESS_KEY.finditer(run)]
        found += [(at + m.start(), 2, at + m.end()) for m in HEX_RUN.finditer(run)]
    taken = sorted((start, end) for start, _, end in found)
    for at, run in runs:
        for m in CANDIDATE.finditer(run):
            start, end = at + m.start(), at + m.end()
            while taken and taken[0][1] <= start:
                taken.pop(0)
            free = not taken or taken[0][0] >= end
            if free and not KNOWN.fullmatch(m[0]) and chars_per_token(m[0], vocabulary) <= MAX_CHARS_PER_TOKEN:
                found.append((start, 3, end))
    return sorted(found)


def scan(docs: DataFrame, vocabulary_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``spans``, an array of (kind, start, end).

    Whole texts are read where they lie, without a shuffle. A null or empty text
    has no spans, rows that repeat an id or have none are scanned like all others,
    and no rows give no rows. Other columns are ignored. ``vocabulary_file`` is
    read on the driver and defaults to byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text.as_py(), shared.value)]
                for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(span))], names=["id", "spans"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {id_type}, spans array<struct<kind string, start long, end long>>").select(
        F.col("id").alias(id_col), "spans"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, (ASSIGN, ACCESS, HEX)), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
