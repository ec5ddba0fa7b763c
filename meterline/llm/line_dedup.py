"""Repeated and nearly repeated lines, one of each kept."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.common import checkpointed, read_table, staged
from meterline.llm.components import connected_components
from meterline.llm.simhash import least_connected

SHINGLE_CHARS = 5
MIN_SIMILARITY = 0.8

# Lines without a letter or digit, such as rules and braces, only structure a
# text; they stay.
WORD = re.compile(r"[^\W_]")

# Ten bands of four minima find a pair at similarity 0.8 with probability 0.995.
BANDS = 10
BAND_ROWS = 4
HASHES = BANDS * BAND_ROWS

# Equal minima from which two lines are compared in full. At similarity 0.8 it
# is 32 on average, and fewer than 22 for one pair in ten thousand.
LEAST_EQUAL = 22

# Names of lines that are sent to every task, at most (8 MB).
BROADCAST_LINES = 1_000_000

# Up to this many lines are compared pair by pair, more by marking shingles.
FEW_LINES = 12

# Lines of one band value that are compared in one task; see ``_meetings``.
TILE = 2048


def _shingles(text: str) -> np.ndarray:
    """The distinct hashed character shingles of a line, in order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    width = min(SHINGLE_CHARS, len(codes))
    sums = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        sums = sums * np.uint64(1_000_003) + codes[i:len(codes) - width + 1 + i]
    return np.unique(sums)


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signatures of lines of at least ``SHINGLE_CHARS``, one row each.

    Two bytes of each minimum are kept: first the low ones of all minima, then
    the high ones.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(lengths)
    flat = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass") + bytes(4 * SHINGLE_CHARS), "<u4")
    sums = np.zeros(len(flat) - SHINGLE_CHARS, np.uint32)
    for i in range(SHINGLE_CHARS):
        sums = sums * np.uint32(2_654_435_761) + flat[i:i + len(sums)]
    # Mixed well once, so that a multiplication and a shift give each further hash.
    sums ^= sums >> np.uint32(15)
    sums *= np.uint32(0x7FEB352D)
    sums ^= sums >> np.uint32(16)
    # A shingle that would run into the next line does not count.
    whole = np.ones(len(sums), bool)
    whole[ends[:, None] - np.arange(1, SHINGLE_CHARS)] = False
    sums, counts = sums[whole], lengths - SHINGLE_CHARS + 1
    first = np.cumsum(counts) - counts
    random = np.random.default_rng(7)
    found = np.empty((2, len(lines), HASHES), np.uint8)
    mixed = np.empty_like(sums)
    for k in range(HASHES):
        factor, shift = random.integers(1, 2**31, dtype=np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 2**32, dtype=np.uint32)
        np.multiply(sums, factor, out=mixed)
        mixed += shift
        least = np.minimum.reduceat(mixed, first)
        found[0, :, k], found[1, :, k] = least & 255, least >> 8 & 255
    return np.concatenate(found, axis=1)


def _split_lines(text: str) -> list[tuple[int, str]]:
    """(line number, normalised line) of every line that takes part."""
    lines = enumerate(line.strip(" \t\r\v\f") for line in text.lower().split("\n"))
    return [(at, line) for at, line in lines if WORD.search(line)]


def _name(line: str) -> int:
    """A line's 64-bit name, as a signed number."""
    return int.from_bytes(xxhash.xxh3_64_digest(line.encode("utf-8", "surrogatepass")), "big", signed=True)


def _signed_lines(rows: DataFrame) -> DataFrame:
    """(id, at, line, signature) of every line; ``rows`` has (id, text).

    Copies of a line within an Arrow batch have its signature only once. Lines
    shorter than a shingle have none: they are compared by their names alone.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                found = [(doc, at, line) for doc, text in enumerate(part.column(1)) for at, line in _split_lines(text.as_py())]
                if not found:
                    continue
                docs, places, lines = zip(*found)
                names = list(map(_name, lines))
                new = {name: line for name, line in zip(names, lines) if len(line) >= SHINGLE_CHARS and name not in seen}
                seen.update(new)
                signed = dict(zip(new, map(bytes, signatures(list(new.values()))))) if new else {}
                yield pa.record_batch([
                    part.column(0).take(pa.array(docs)), pa.array(places, pa.int32()), pa.array(names, pa.int64()),
                    pa.array([signed.pop(name, None) for name in names], pa.binary()),
                ], names=["id", "at", "line", "signature"])

    return rows.mapInArrow(sign, f"id {rows.schema['id'].dataType.simpleString()}, at int, line long, signature binary")


def _line_texts(rows: DataFrame) -> DataFrame:
    """(line, norm): the text behind every line's name, once an Arrow batch."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for start in range(0, len(batch), 100):
                found = {_name(line): line for text in batch.column(1).slice(start, 100) for _, line in _split_lines(text.as_py())}
                new = [name for name in found if name not in seen]
                seen.update(new)
                yield pa.record_batch([pa.array(new, pa.int64()), pa.array([found[n] for n in new], pa.string())], names=["line", "norm"])

    return rows.mapInArrow(read, "line long, norm string")


def _bands(signed: DataFrame) -> DataFrame:
    """Distinct (key, line) rows: lines with equal minima in a band share a key."""
    part = lambda start: F.substring("signature", start + 1, BAND_ROWS)
    keys = F.array(*(F.xxhash64(F.lit(b), part(b * BAND_ROWS), part(HASHES + b * BAND_ROWS)) for b in range(BANDS)))
    return signed.where("signature IS NOT NULL").select(F.explode(keys).alias("key"), "line").repartition("key").distinct()


def _meetings(bands: DataFrame) -> DataFrame:
    """(cell, line) rows such that lines with a common key meet in some cell.

    Keys of one line are dropped, and of keys with the same lines all but one. A
    key with very many lines is cut into tiles, and every two tiles share a
    cell, so that no task compares them all.
    """
    key = Window.partitionBy("key")
    members = F.bit_xor(F.xxhash64("line")).over(key)
    shared = checkpointed(bands.select("key", "line", F.count("*").over(key).alias("n"), members.alias("members")).where("n > 1"))
    once = shared.groupBy("n", "members").agg(F.min("key").alias("key")).select("key")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("line"), tiles).cast("int")
    others = F.when(tiles > 1, F.array_remove(F.sequence(F.lit(0), tiles - 1), tile)).otherwise(F.array(F.lit(0)))
    placed = shared.join(once, "key").select("key", "line", tile.alias("tile"), F.explode(others).alias("other"))
    return placed.select(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"), "line")


def alike(cells: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """For each row the first row that likely similar lines of its cell lead to.

    Rows are sorted by cell. Each is compared with the next, the one after that
    and so on while both are of one cell, for all cells at once.
    """
    row, step, pairs = np.arange(len(cells)), 0, [(np.empty(0, np.int64),) * 2]
    while len(row):
        step += 1
        row = row[row + step < len(cells)]
        row = row[cells[row] == cells[row + step]]
        near = row[(minima[row] == minima[row + step]).sum(axis=1) >= LEAST_EQUAL]
        pairs.append((near, near + step))
    return least_connected(np.arange(len(cells)), *map(np.concatenate, zip(*pairs)))


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``cell`` regrouped so that no cell is cut."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column(0).to_numpy()
        last = int(np.searchsorted(cells, cells[-1]))
        if rest and (last or rest[-1].column(0)[-1].as_py() != cells[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def _likely(meetings: DataFrame, signed: DataFrame) -> DataFrame:
    """``meetings`` cut down to lines whose signatures say that they are similar.

    Most lines that share one band are not similar, and whole signatures tell at
    a fraction of the texts' size. Of cells with the same lines one is kept.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            cells, lines = table["cell"].to_numpy(), table["line"].to_numpy()
            minima = np.frombuffer(b"".join(table["minima"].to_pylist()), np.uint8).reshape(-1, HASHES)
            lead = alike(cells, minima)
            linked = np.flatnonzero(np.bincount(lead, minlength=len(lead))[lead] > 1)
            yield pa.record_batch([pa.array(cells[linked]), pa.array(lines[lead[linked]]), pa.array(lines[linked])], names=["cell", "lead", "line"])

    known = signed.where("signature IS NOT NULL").select("line", F.substring("signature", 1, HASHES).alias("minima"))
    rows = meetings.join(known.join(meetings.select("line").distinct(), "line", "left_semi").dropDuplicates(["line"]), "line")
    groups = rows.select("cell", "line", "minima").repartition("cell").sortWithinPartitions("cell").mapInArrow(group, "cell long, lead long, line long")
    groups = checkpointed(groups.select(F.xxhash64("cell", "lead").alias("cell"), "line"))
    members = groups.groupBy("cell").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line")).alias("members"))
    return groups.join(members.groupBy("n", "members").agg(F.min("cell").alias("cell")), "cell", "left_semi")


def linked_in_cell(lines: list[int], texts: list[str]) -> list[tuple[int, int]]:
    """Links that join all similar lines of a cell, one a line at most."""
    first = (_joined_few if len(lines) <= FEW_LINES else _joined_many)(texts)
    return [(lines[i], lines[j]) for i, j in enumerate(first) if i != j]


def _joined_few(texts: list[str]) -> list[int]:
    """For each line the first one that similar lines lead to, pair by pair."""
    sets = [{t[i:i + SHINGLE_CHARS] for i in range(max(len(t) - SHINGLE_CHARS, 0) + 1)} for t in texts]
    first = list(range(len(texts)))
    for j, theirs in enumerate(sets):
        for i, mine in enumerate(sets[:j]):
            # A much smaller set cannot hold enough of a larger one.
            both = len(mine) + len(theirs)
            if first[i] != first[j] and min(len(mine), len(theirs)) >= MIN_SIMILARITY * max(len(mine), len(theirs)):
                common = len(mine & theirs)
                if common >= MIN_SIMILARITY * (both - common):
                    low, high = sorted((first[i], first[j]))
                    first = [low if f == high else f for f in first]
    return first


def _joined_many(texts: list[str]) -> np.ndarray:
    """The same for many lines: each is compared at once with all later ones that no
    link joins to it yet. Its shingles are marked and the marks counted in the others."""
    sets = list(map(_shingles, texts))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(flat, np.cumsum(sizes)[:-1])
    marks = np.zeros(len(flat), np.int32)
    first = np.arange(len(texts))
    for i, mine in enumerate(sets):
        rest = np.flatnonzero(first[i + 1:] != first[i]) + i + 1
        if not len(rest):
            continue
        marks[mine] = 1
        common = np.add.reduceat(marks[np.concatenate([sets[j] for j in rest])], np.cumsum(sizes[rest]) - sizes[rest])
        marks[mine] = 0
        near = rest[common >= MIN_SIMILARITY * (sizes[i] + sizes[rest] - common)]
        if len(near):
            joined = np.unique(first[[i, *near]])
            first[np.isin(first, joined)] = joined[0]
    return first


def _links(meetings: DataFrame, lines: DataFrame) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, texts = None, [], []

        def close() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1 and (links := linked_in_cell(ids, texts)):
                left, right = zip(*links)
                yield pa.record_batch([pa.array(left), pa.array(right)], names=["a", "b"])

        for batch in batches:
            for now, line, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if now != cell:
                    yield from close()
                    cell, ids, texts = now, [], []
                ids.append(line)
                texts.append(text)
        yield from close()

    rows = meetings.join(lines, "line").select("cell", "line", "norm").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInArrow(verify, "a long, b long").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, at) of every line that repeats an earlier one, exactly or nearly.

    Lines are compared in lower case and without white space around them. Those
    that share at least 80% of their distinct five-character shingles (Jaccard)
    are linked; of all lines that links connect, the first by document id and
    line number stays. Lines shorter than a shingle must be equal. Lines without
    a letter or digit and rows with a null id or text do not take part.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    signed = staged(_signed_lines(rows))
    lines = signed.select("id", "at", "line")
    likely = checkpointed(_likely(checkpointed(_meetings(_bands(signed))), signed))
    # Only the texts of lines that are compared are moved, if their names fit in
    # every task; else all texts are shuffled once.
    wanted = checkpointed(likely.select("line").distinct())
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = _line_texts(rows).join(wanted, "line", "left_semi").dropDuplicates(["line"])
    found = connected_components(_links(likely, texts), "a", "b")
    firsts = lines.groupBy("line").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
    firsts = checkpointed(firsts.join(found, F.col("line") == F.col("node"), "left").where("n > 1 OR node IS NOT NULL").select(
        "line", "first", F.coalesce("component", "line").alias("group")
    ))
    stays = firsts.join(firsts.groupBy("group").agg(F.min("first").alias("stays")), "group").select("line", "stays")
    return lines.select("id", "at", "line").join(stays, "line").where(
        (F.col("id") != F.col("stays.id")) | (F.col("at") != F.col("stays.at"))
    ).select("id", "at")


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the lines that ``repeated_lines`` found.

    All rows and columns stay, also where no line is left. Null texts stay null.
    Rows that repeat an id lose the same line numbers; ``dropped_lines`` is added
    with them (replacing a column of that name).
    """
    dropped = repeated.groupBy(F.col("id").alias("__id")).agg(F.array_sort(F.collect_set("at")).alias("__at"))
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda line, at: ~F.array_contains("__at", at))
    text = F.when(F.col("__at").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    numbers = F.coalesce("__at", F.array().cast("array<int>"))
    joined = docs.join(dropped, F.col(id_col) == F.col("__id"), "left")
    return joined.withColumn(text_col, text).withColumn("dropped_lines", numbers).drop("__id", "__at")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat others, and their numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, repeated_lines(docs))
