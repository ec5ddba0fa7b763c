"""Packing documents into fixed-length token sequences by best-fit decreasing."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.common import read_table
from meterline.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_ID = 1

# Tokens that a task holds before it packs them and starts afresh. A few windows
# of each such batch stay partly empty, out of several thousand.
BATCH_TOKENS = 8_000_000

PIECE_FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows by the room they have left, in a segment tree over the room.

    ``take`` finds the fullest window that still has room for a piece. The tree
    holds how many windows are open below each node, so a search looks at one
    path up and one path down.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that some window has."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves

    def take(self, length: int) -> tuple[int, int]:
        """Place a piece; returns its window and its offset there."""
        room = self._tightest(length)
        if room is None:
            window, room = self.count, self.capacity
            self.count += 1
        else:
            window = self.windows[room].pop()
            self._change(room, -1)
        if room > length:
            self._put(window, room - length)
        return window, self.capacity - room


def pack_lengths(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int, int]]]:
    """Place each length as (start, length, window, offset) pieces.

    A length over the capacity is first cut into full windows; what is left is
    placed from the longest to the shortest, each in the fullest window with room.
    """
    windows = OpenWindows(capacity)
    placed: list[list[tuple[int, int, int, int]]] = []
    for length in lengths:
        full = length // capacity
        placed.append([(k * capacity, capacity, *windows.take(capacity)) for k in range(full)])
    rest = [(length % capacity, i) for i, length in enumerate(lengths) if length % capacity]
    for length, i in sorted(rest, key=lambda r: (-r[0], r[1])):
        placed[i].append((lengths[i] - length, length, *windows.take(length)))
    return placed


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Cut and pack every document's tokens; returns one row per piece.

    Each text is encoded whole and followed by ``end_id``; null counts as empty.
    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit values,
    ``start`` the tokens of the document before it, ``sequence_id`` and
    ``offset`` its place. Offsets of a sequence run from 0 without gaps, and a
    reader pads what is short of ``capacity``. Tasks pack what they read in
    batches of bounded size, so nothing is shuffled and row order is nearly kept.
    Rows that repeat an id are packed each on its own. No rows give no rows.
    ``tokenizer_file`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value)
        first_sequence = TaskContext.get().partitionId() << 32
        ids: list[object] = []
        tokens: list[bytes] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence, held
            placed = pack_lengths([len(t) // 4 for t in tokens], capacity)
            pieces = [
                (ids[i], start, length, tokens[i][4 * start:4 * (start + length)], len(tokens[i]) // 4, first_sequence + window, offset)
                for i, parts in enumerate(placed) for start, length, window, offset in parts
            ]
            first_sequence += 1 + max(p[5] for p in pieces) - first_sequence
            for at in range(0, len(pieces), 4096):
                columns = list(zip(*pieces[at:at + 4096]))
                yield pa.record_batch(
                    [pa.array(columns[0], id_arrow), *(pa.array(c, pa.binary() if k == 2 else pa.int64()) for k, c in enumerate(columns[1:]))],
                    names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
            ids.clear()
            tokens.clear()
            held = 0

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode(text.as_py() or "") + end
                ids.append(doc)
                tokens.append(found)
                held += len(found) // 4
                if held >= BATCH_TOKENS:
                    yield from flush()
        if ids:
            yield from flush()

    return rows.mapInArrow(pack, f"`{id_col}` {id_type}, {PIECE_FIELDS}")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
