"""Secret scans against a plain search. All keys and passwords are made up for the test."""

import hashlib
import os
import random
import re
import string

import pytest

from meterline.llm import secret_scan

PLAIN = (
    (re.compile(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]+"), 0, 16),
)


@pytest.fixture(scope="module")
def vocabulary():
    return secret_scan.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def known_spans(text):
    return sorted((m.start(), k, m.end()) for k, (p, group, least) in enumerate(PLAIN) for m in p.finditer(text) if len(m[group]) >= least)


def test_known_forms_match_a_plain_search(vocabulary):
    rng = random.Random(6)
    bits = ["token", "secret", "PassWord", "api_key", "APIKEY", "toKen", "ſecret", "=", ": ", '"', "'", " ", "\n", "é", "İ", "AKIA", "AKIA" + "Q7" * 8, "0af3" * 5, "deadbeef", "x" * 13, "k-9_/", "."]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        assert [s for s in secret_scan.find_secrets(text, vocabulary) if s[1] < 3] == known_spans(text), text


def test_random_strings_stand_out_and_names_do_not(vocabulary):
    rng = random.Random(7)
    for _ in range(200):
        made = "x7" + "".join(rng.choices(string.ascii_letters + string.digits, k=38))
        assert secret_scan.find_secrets(f"é use {made}, please", vocabulary) == [(6, 3, 46)]
    for harmless in (
        "getUserAccountByIdentifier", "some-article-title-about-cats-2019", "Donaudampfschifffahrtsgesellschaft", "x" * 5000, "=" * 80,
        "2024-05-11T10-22-33Z", "0049-170-5550-1234-99", "EEBB3FDC-C17B-88C3-16D9-D0A1BEB63AAE", "D41D8CD98F00B204E9800998ECF8427E",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    ):
        assert secret_scan.find_secrets(harmless, vocabulary) == [], harmless


def test_rows_with_nulls_repeats_and_long_texts(spark):
    key = "AKIA" + "Z9" * 8
    rows = [(1, None, "x"), (2, "", None), (None, key, ""), (4, "word " * 40_000 + key, ""), (4, "no secret here", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(2)
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in secret_scan.scan(docs).collect())
    assert found == [(0, [("access", 0, 20)]), (1, []), (2, []), (4, []), (4, [("access", 200_000, 200_020)])]
    assert secret_scan.scan(docs.limit(0)).count() == 0


def test_every_document_of_a_folder(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = secret_scan.document_secrets(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = known_spans(texts[r.doc_id])
        written = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest() and set(written.split(",")) <= set(r.spans.split(","))
