"""The Merkle manifest against a brute-force version on small made-up rows."""

import hashlib
import re
import zlib

from pyspark.sql import functions as F

from meterline.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, path int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    parts = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
    return sha("".join(parts))


def tree(nodes):
    """The root, and for each node the (left, right) siblings of every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 8)
        for i, members in enumerate(below):
            start = i - i % 8
            for m in members:
                paths[m].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 8])))
        below = [sum(below[a:a + 8], []) for a in starts]
        nodes = [sha("".join(nodes[a:a + 8])) for a in starts]
    return nodes[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted(((r[0], leaf_of(r)) for r in rows if r[2] == k), key=lambda n: (n[0] is not None, n)) for k in langs]
    trees = [tree([leaf for _, leaf in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return [
        (i, leaf, sub, root, below + up)
        for g, (sub, paths), up in zip(groups, trees, above) for (i, leaf), below in zip(g, paths)
    ]


def found(spark, rows):
    df = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), carry=["source"])
    return df, [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in df.collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r))


def test_manifest_matches_brute_force(spark):
    # One language spans several blocks, others have 1, 8, 9 and 65 rows; one has no name.
    sizes = {"en": 1100, "é": 1, "z": 8, "": 9, None: 65}
    rows = [(1000 * k + i, f"s{i % 3}", lang, i, f"Text {i} é", "x", 1) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    df, got = found(spark, rows)
    assert ordered(got) == ordered(expected(rows))
    assert df.where(merkle.folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert df.where(merkle.folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).count() == 0


def test_nulls_repeated_rows_and_long_texts(spark):
    rows = [(None, None, None, None, None, None, None), (7, "", "de", 0, "", "", 0), (7, "", "de", 0, None, "", 0)]
    rows += [(8, "a", "de", 9, "word " * 50_000, "", 0)] * 2
    assert ordered(found(spark, rows)[1]) == ordered(expected(rows))


def test_one_row_and_no_rows(spark):
    row = (1, "a", "en", 2, "hi", "", 0)
    assert found(spark, [row])[1] == [(1, leaf_of(row), leaf_of(row), leaf_of(row), [])]
    assert found(spark, [])[1] == []


def test_changed_documents_fail_their_proof(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    changed = {r.doc_id for r in docs if zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and re.search("[A-Z]", r.text or "")}
    rows = merkle.document_manifest(spark, odd_dir).collect()
    assert len(rows) == len(docs) and {r.doc_id for r in rows if not r.verified} == changed
    want = expected([tuple(r[f] for f in merkle.FIELDS) for r in docs])
    proofs = [(*row, sha("".join(left + right for left, right in path))) for *row, path in want]
    assert ordered((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows) == ordered(proofs)
