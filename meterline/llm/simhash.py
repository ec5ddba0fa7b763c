"""Near duplicates by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import checkpointed, read_table
from meterline.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Blocks of bits that fingerprints of one cell have in common.
SHARED = 3

# Fingerprints of one cell that one task compares with each other. Larger
# sets are cut into tiles of this size, and every two tiles meet in some task.
TILE = 1024

FULL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. Bit i is set
    when it is set in over half of the shingles' XXH64 hashes. A text shorter
    than a shingle is one shingle; a text without words (or null) gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """(id, fp) per document; fp is the fingerprint's bits as a signed long."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        score, "id long, fp long"
    )


def close_pairs(values: np.ndarray, radius: int, first_plane: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of the fingerprints at most ``radius`` bits apart.

    The fingerprints are turned into 64 vertical bit planes, so that one word
    operation advances 64 distances. Distances are kept in carry-save counters
    that overflow once they exceed the radius; a block of 64 is abandoned as soon
    as all of its distances have.
    """
    n = len(values)
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), dtype=np.uint8)
    bits[:n] = np.unpackbits(np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    flips = np.where(bits[:n].T == 1, FULL, np.uint64(0))
    order = [(first_plane + p) % 64 for p in range(64)]
    width = radius.bit_length()
    head_start = 2**width - 1 - radius
    found = []
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        first_word = at // 64
        span = words - first_word
        # Positions up to the row's own, and past the end, count as too far.
        column = np.arange(first_word * 64, words * 64)
        taken = (column[None, :] <= rows[:, None]) | (column[None, :] >= n)
        over = np.packbits(taken, axis=1, bitorder="little").view("<u8").reshape(-1)
        row, word = np.repeat(rows, span), np.tile(np.arange(first_word, words), len(rows))
        counter = [np.full(len(over), FULL if head_start >> k & 1 else 0, np.uint64) for k in range(width)]
        for step, plane in enumerate(order):
            carry = planes[plane][word] ^ flips[plane][row]
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry
            if step >= 11 and step % 6 == 5:
                live = np.flatnonzero(over != FULL)
                if not len(live):
                    break
                if len(live) < 0.7 * len(over):
                    over, row, word = over[live], row[live], word[live]
                    counter = [c[live] for c in counter]
        else:
            hit = np.flatnonzero(over != FULL)
            near = np.unpackbits((~over[hit]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            at_hit, bit = np.nonzero(near)
            found.append((row[hit][at_hit], word[hit][at_hit] * 64 + bit))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def least_connected(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the smallest node that links (left, right) lead to."""
    least = nodes.copy()
    while True:
        low = np.minimum(least[left], least[right])
        before = least.copy()
        np.minimum.at(least, left, low)
        np.minimum.at(least, right, low)
        if np.array_equal(before, least):
            return least


def cell_keys(radius: int) -> list[tuple[int, ...]]:
    """Blocks of the fingerprint that rows of one cell share, one choice per kind of cell.

    The 64 bits are cut into radius + SHARED blocks. Two fingerprints at most
    ``radius`` bits apart differ in at most ``radius`` blocks, so they agree on at
    least SHARED of them, and every choice of SHARED blocks is a kind of cell.
    """
    return list(combinations(range(radius + SHARED), SHARED))


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Spanning links between distinct fingerprints within the radius.

    Only rows that meet in some cell are compared. With three shared blocks, a cell's
    key has about half of the bits, so cells stay small however many rows there are.
    """
    blocks = radius + SHARED
    edges = [64 * b // blocks for b in range(blocks + 1)]
    choices = cell_keys(radius)
    masks = [sum(((1 << edges[b + 1] - edges[b]) - 1) << edges[b] for b in choice) for choice in choices]
    # Bit planes of a block that the cell does not share tell rows apart soonest.
    planes = [edges[min(set(range(blocks)) - set(choice), default=0)] for choice in choices]
    keys = F.array(*(
        F.struct(F.lit(k).alias("band"), F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("key")) for k, mask in enumerate(masks)
    ))
    rows = prints.select("node", "fp", F.explode(keys).alias("k")).select("node", "fp", "k.*")
    met = rows.groupBy("band", "key").count().where("count > 1").select(
        "band", "key", F.ceil(F.col("count") / TILE).cast("int").alias("tiles")
    )
    tile = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    others = F.when(F.col("tiles") > 1, F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("tile"))).otherwise(
        F.array(F.lit(0))
    )
    cells = (
        rows.join(met, ["band", "key"]).withColumn("tile", tile).withColumn("other", F.explode(others))
        .select("band", "key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "node", "fp")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _whole_cells(batches, TILE):
            nodes, values = cell["node"], cell["fp"].view(np.uint64)
            left, right = close_pairs(values, radius, first_plane=planes[int(cell["band"][0])])
            if len(left):
                least = least_connected(nodes, left, right)
                linked = np.flatnonzero(least != nodes)
                yield pa.record_batch([pa.array(nodes[linked]), pa.array(least[linked])], names=["node", "other"])

    by = ["band", "key", "low", "high"]
    return cells.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, "node long, other long")


def _whole_cells(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[dict[str, np.ndarray]]:
    """Sorted rows regrouped so that no cell is cut and most groups are large."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(batch.schema.names)}
        rows = {k: np.concatenate([rest[k], v]) if rest else v for k, v in new.items()}
        same = np.ones(max(len(rows["fp"]) - 1, 0), bool)
        for k in ("band", "key", "low", "high"):
            same &= rows[k][1:] == rows[k][:-1]
        start = 0
        for end in np.flatnonzero(~same) + 1:
            if end - start >= least_rows:
                yield {k: v[start:end] for k, v in rows.items()}
                start = end
        rest = {k: v[start:] for k, v in rows.items()}
    if rest and len(rest["fp"]):
        yield rest


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document with its fingerprint and its component.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that links lead
    to, the document's own included. Empty and null texts share fingerprint zero
    and are linked like any others. Rows that repeat an id are judged each by
    its own text; rows with a null id get a component but never name one, unless
    no row of their fingerprint has an id (then it is null). No rows give no rows.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    # Equal fingerprints are one node, so large groups of copies end here.
    nodes = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("node")))
    found = connected_components(_links(nodes.where("node IS NOT NULL"), max_distance), "node", "other")
    named = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The documents with one of each component: the row with the smallest id.

    Columns and texts stay as given. Rows with a null id are kept.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("__copy")).distinct()
    return docs.join(copies, docs[id_col] == copies["__copy"], "left_anti")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
