"""The pipeline from documents to packed sequences, stage by stage."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, odd_dir):
    """What each stage returns, on a folder with copies, nulls and junk."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    found = [("documents", docs)]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).cache()
        found.append((name, docs))
    return found


def test_stages_hand_on_documents_that_they_keep(stages):
    original = stages[0][1]
    texts = {r.doc_id: r.text for r in original.collect()}
    for name, docs in stages[1:-1]:
        assert docs.columns == original.columns, name
        assert all(texts[r.doc_id] == r.text for r in docs.collect()), name
    counts = [docs.count() for _, docs in stages]
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0


def test_no_copies_are_left(stages):
    exact, near = (stages[k][1].collect() for k in (2, 3))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in exact]
    assert len(set(plain)) == len(plain)
    prints = [simhash.fingerprint(r.text) for r in near]
    assert min((a ^ b).bit_count() for i, a in enumerate(prints) for b in prints[:i]) > simhash.MAX_DISTANCE


def test_every_mixed_document_is_packed_whole(stages):
    mixed, packed = stages[4][1], stages[5][1]
    sizes = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    copies = mixed.groupBy("doc_id").count()
    joined = sizes.join(copies, "doc_id", "full").collect()
    assert joined and all(r.n == r["count"] * r.tokens for r in joined)


def test_odd_rows_and_no_rows(spark, odd_dir):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (None, "Some plain words of a text.", "en", "a", 27), (3, "word " * 9000, "en", None, 45_000), (3, "word " * 9000, "en", None, 45_000)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, SCHEMA)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, odd_dir)
            assert docs.collect() is not None
        assert given or docs.count() == 0
