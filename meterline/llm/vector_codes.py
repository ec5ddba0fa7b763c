"""Compact codes for vectors: the nearest codebook entry of each part.

Every vector is cut into equal parts, and each part position has a codebook of
its own. A vector's code names, part by part, the entry that lies nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table, staged

PARTS = 16
ENTRIES = 64
ROUNDS = 2

# Components are stored as whole multiples of 1 / SCALE, rounded down.
SCALE = 256

# Largest stored component, so that distances fit 64-bit integers.
MAX_COMPONENT = 2**27

# Vectors that are sorted together, and neighbours that share one box.
SHELF = 16_384
BOX = 32


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Positions of integer points (n x dimensions) along a Hilbert curve.

    Coordinates are first scaled to as many bits as fit a 64-bit key; beyond 60
    dimensions the rest does not count. The order only decides how tight boxes are.
    """
    points = points[:, :60]
    n, width = points.shape
    bits = min(60 // width, 10)
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    axes = [((points[:, i] - low[i]) * ((1 << bits) - 1) // span[i]).astype(np.int64) for i in range(width)]
    # From coordinates to the curve's transposed index (Skilling, 2004).
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(width):
            flip = -(axes[i] >> bit & 1)
            swap = (axes[0] ^ axes[i]) & below & ~flip
            axes[0] = axes[0] ^ (below & flip) ^ swap
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, width):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(n, np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= -(axes[-1] >> bit & 1) & ((1 << bit) - 1)
    key = np.zeros(n, np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> bit & 1
    return np.argsort(key, kind="stable")


class Boxes:
    """Parts of one position, sorted along the curve, in boxes of ``BOX`` neighbours.

    The last box is filled up with copies of the last part; ``rows`` counts the
    parts without them.
    """

    def __init__(self, parts: np.ndarray) -> None:
        self.rows = len(parts)
        self.order = hilbert_order(parts)
        filled = np.concatenate([self.order, np.repeat(self.order[-1:], -self.rows % BOX)])
        self.points = parts[filled].reshape(-1, BOX, parts.shape[1])
        self.low, self.high = self.points.min(axis=1), self.points.max(axis=1)
        self.sums = self.points.sum(axis=1, dtype=np.int64)

    def pack(self) -> dict[str, bytes]:
        return {"order": self.order.astype("<i4").tobytes(), **{k: getattr(self, k).astype("<i8" if k == "sums" else "<i4").tobytes() for k in ("points", "low", "high", "sums")}}

    @classmethod
    def unpack(cls, saved: dict[str, bytes], width: int) -> Boxes:
        box = cls.__new__(cls)
        box.order = np.frombuffer(saved["order"], "<i4")
        box.rows = len(box.order)
        box.points = np.frombuffer(saved["points"], "<i4").reshape(-1, BOX, width)
        box.low, box.high = (np.frombuffer(saved[k], "<i4").reshape(-1, width) for k in ("low", "high"))
        box.sums = np.frombuffer(saved["sums"], "<i8").reshape(-1, width)
        return box

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(boxes x BOX) arrays: each part's nearest entry and squared distance.

        An entry is on a box's shortlist unless its least possible distance
        exceeds another entry's greatest. Ties go to the lower index.
        """
        reach = max(int(np.abs(self.low).max()), int(np.abs(self.high).max()), int(np.abs(entries).max()))
        exact = np.int32 if 4 * reach * reach * entries.shape[1] < 2**31 else np.int64
        low, high, entries = self.low.astype(exact), self.high.astype(exact), entries.astype(exact)
        least = np.zeros((len(low), len(entries)), exact)
        most = np.zeros_like(least)
        for i in range(entries.shape[1]):
            under, over = low[:, i, None] - entries[:, i], entries[:, i] - high[:, i, None]
            least += np.maximum(np.maximum(under, over), 0) ** 2
            most += np.minimum(under, over) ** 2
        listed = least <= most.min(axis=1, keepdims=True)
        length = listed.sum(axis=1)
        # Entry numbers on the shortlist, in ascending order, then the others.
        ranked = np.argsort(~listed, axis=1, kind="stable")
        chosen = np.empty(self.points.shape[:2], np.int64)
        distance = np.empty(self.points.shape[:2], np.int64)
        by_length = np.argsort(length, kind="stable")
        for at in range(0, len(by_length), 64):
            boxes = by_length[at:at + 64]
            some = ranked[boxes, :length[boxes[-1]]]
            gap = np.zeros((len(boxes), BOX, some.shape[1]), exact)
            points = self.points[boxes].astype(exact)
            for i in range(entries.shape[1]):
                gap += (points[:, :, i, None] - entries[some, i][:, None, :]) ** 2
            # Entries past a shorter list lose: one on the list is nearer.
            best = gap.argmin(axis=2)
            chosen[boxes] = np.take_along_axis(some, best, axis=1)
            distance[boxes] = np.take_along_axis(gap, best[:, :, None], axis=2)[:, :, 0]
        return chosen, distance

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts each entry is nearest to, and the sum of those parts."""
        chosen, _ = self.nearest(entries)
        counts = np.zeros(len(entries), np.int64)
        sums = np.zeros(entries.shape, np.int64)
        whole = (chosen == chosen[:, :1]).all(axis=1)
        if self.rows % BOX:
            whole[-1] = False
        np.add.at(counts, chosen[whole, 0], BOX)
        np.add.at(sums, chosen[whole, 0], self.sums[whole])
        single = np.flatnonzero(np.repeat(~whole, BOX)[:self.rows])
        np.add.at(counts, chosen.reshape(-1)[single], 1)
        np.add.at(sums, chosen.reshape(-1)[single], self.points.reshape(-1, entries.shape[1])[single])
        return counts, sums


BOX_PARTS = ("order", "points", "low", "high", "sums")
SAVED_BOXES = pa.list_(pa.struct([(name, pa.binary()) for name in BOX_PARTS]))


def _shelves(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Rows of up to ``SHELF`` vectors: their ``doc`` structs and the boxes of each part position."""
    doc = vectors.schema["doc"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SHELF:
                yield shelf(held)
                held = []
        if sum(map(len, held)):
            yield shelf(held)

    def shelf(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        docs, values = rows.column("doc").chunk(0), rows.column("vector").chunk(0).flatten()
        cut = values.to_numpy(zero_copy_only=False).reshape(len(docs), parts, width)
        boxes = [Boxes(cut[:, p]).pack() for p in range(parts)]
        listed = pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)
        return pa.record_batch([listed, pa.array([boxes], SAVED_BOXES)], names=["docs", "boxes"])

    fields = ", ".join(f"{name}: binary" for name in BOX_PARTS)
    return vectors.mapInArrow(build, f"docs array<{doc}>, boxes array<struct<{fields}>>")


def _moved(shelves: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for saved in (boxes for batch in batches for boxes in batch.column(0)):
            for p, box in enumerate(saved):
                counts, sums = Boxes.unpack(box.as_py(), width).totals(codebooks[p])
                totals[p] += np.column_stack([counts, sums])
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals.reshape(-1)[used])], names=["place", "total"])

    found = np.zeros(parts * entries * (width + 1), np.int64)
    for r in shelves.select("boxes").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        found[r.place] = r.total
    found = found.reshape(parts, entries, width + 1)
    counts = found[:, :, :1]
    return np.where(counts > 0, found[:, :, 1:] // np.maximum(counts, 1), codebooks)


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
    id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part x entry x component).

    Returns one row per vector: its id, the columns named in ``carry``, ``code``
    (an entry number per part, as two hex digits each) and ``error``, the squared
    distance to what the code stands for, in units of 1 / SCALE.

    The codebooks start as the parts of the ``entries`` vectors with the smallest
    ids. In each round, every part counts towards its nearest entry (ties: the lower
    index), and entries move to the mean of their parts, rounded down; an entry
    without parts stays. All vectors take part in every round.

    Null vectors and vectors with a null or non-finite component are left out, and
    so are vectors of another length than the first one's. Rows that repeat an id
    are vectors of their own; a null id comes last. Without any vector there are no
    rows and no codebook entries. A length that ``parts`` does not divide, and
    components beyond +-2**19, raise an error.
    """
    spark = vectors.sparkSession
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.where(usable & (F.size(vector_col) > 0)).select(F.struct(F.col(id_col).alias("id"), *carry).alias("doc"), whole.alias("vector"))
    first = rows.select("doc.id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return rows.select(F.col("doc.id").alias(id_col), *(f"doc.{c}" for c in carry), F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0].vector)
    if length % parts or not 1 <= entries <= 256:
        raise ValueError(f"cannot cut {length} components into {parts} parts with {entries} entries")
    width = length // parts
    within = F.forall("vector", lambda x: F.abs(x) <= MAX_COMPONENT)
    checked = F.when(within, F.col("vector").cast("array<int>")).otherwise(F.raise_error(F.lit("a vector component is too large")))
    same = rows.where(F.size("vector") == length)
    shelves = staged(_shelves(same.select("doc", checked.alias("vector")), parts, width))
    codebooks = np.array([r.vector for r in first if len(r.vector) == length], np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _moved(shelves, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, saved in (pair for batch in batches for pair in zip(batch.column(0), batch.column(1))):
            codes = np.empty((len(docs), parts), np.uint8)
            error = np.zeros(len(docs), np.int64)
            for p, box in enumerate(saved):
                boxes = Boxes.unpack(box.as_py(), width)
                chosen, distance = (a.reshape(-1)[:boxes.rows] for a in boxes.nearest(codebooks[p]))
                codes[boxes.order, p] = chosen
                error[boxes.order] += distance
            text = codes.tobytes().hex()
            step = 2 * parts
            yield pa.record_batch(
                [docs.values, pa.array([text[i:i + step] for i in range(0, len(text), step)]), pa.array(error)], names=["doc", "code", "error"]
            )

    doc = rows.schema["doc"].dataType.simpleString()
    found = shelves.mapInArrow(encode, f"doc {doc}, code string, error long")
    return found.select(F.col("doc.id").alias(id_col), *(f"doc.{c}" for c in carry), "code", "error"), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label and a digest of the codebooks."""
    found, codebooks = compress(read_table(spark, data_dir, "embeddings"), carry=("label",))
    found = staged(found)
    labels = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return found.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
