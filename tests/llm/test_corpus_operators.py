"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import exact_dedup, html_extract, language, line_dedup, mixing, packing, pii, quality_model, quality_rules, simhash
from meterline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, row string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion of old herbs and cold water "


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    words = PROSE.split()
    rows = [(i, " ".join(rng.choice(words, 40)) + f" end{i}.", "en", f"s{i % 3}", "x") for i in range(30)]
    rows += [(40, rows[0][1].replace(" ", " \t"), "en", None, None), (41, None, None, None, None), (42, "", "en", "s0", ""), (43, "Of.", None, "s9", "")]
    rows += [(44, "word " * 9000, "en", "s1", ""), (45, "1234 5678", "de", "s1", ""), (45, "1234 5678", "de", "s1", ""), (None, rows[1][1], "en", "s2", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.collect()]


def test_exact_groups_match_brute_force(docs):
    groups = defaultdict(list)
    for i, text, _ in texts(docs):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()].append(i)
    rows = exact_dedup.duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        members = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(i for i in members if i is not None), len(members))
    assert sum(r.kept for r in rows) == len(groups) == exact_dedup.drop_duplicates(docs).count()


def test_bit_sliced_distances_match_brute_force():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    values[200:] = values[:100] ^ np.uint64(1 << 9) ^ (np.uint64(1) << rng.integers(0, 60, 100, dtype=np.uint64))
    values[100:140] = values[0] ^ (np.uint64(7) << np.arange(40, dtype=np.uint64))
    for radius in (0, 1, 3, 4):
        found = set(zip(*(x.tolist() for x in simhash.close_pairs(values, radius, 16))))
        want = {(i, j) for i in range(300) for j in range(i + 1, 300) if int(values[i] ^ values[j]).bit_count() <= radius}
        assert found == want


def test_simhash_components_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    prints = [(i, simhash.fingerprint(t)) for i, t, _ in texts(docs)]
    found = simhash.near_duplicates(docs)
    least = {p: min(i for i, q in prints if q == p and i is not None) for _, p in prints}
    for _ in prints:
        least = {p: min(n for q, n in least.items() if (p ^ q).bit_count() <= 3) for p in least}
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id) for r in found.collect()) == sorted((i or -1, f"{p:016x}", least[p]) for i, p in prints)


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 102), (102, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100, 102: 100}


def test_pieces_rebuild_every_text(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(tokenizer.encode(t, add_special_tokens=False).ids + [1] for _, t, _ in texts(docs))
    found, windows, singles = defaultdict(dict), defaultdict(list), []
    for r in packing.pack_documents(docs).collect():
        assert len(r.ids) == 4 * r.length
        windows[r.sequence_id].append((r.offset, r.length))
        if r.doc_id != 45:
            found[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        else:
            singles.append(np.frombuffer(r.ids, "<u4").tolist())
    assert sorted([sum((p[k] for k in sorted(p)), []) for p in found.values()] + singles) == want
    for parts in windows.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= packing.SEQUENCE_TOKENS


def test_best_fit_takes_the_fullest_window():
    placed = packing.pack_lengths([6, 7, 3, 4, 25], 10)
    assert [p[:2] for p in placed[4]] == [(0, 10), (10, 10), (20, 5)]
    assert placed[2][0][2] == placed[1][0][2] and placed[3][0][2] == placed[0][0][2]


def test_mix_meets_targets(docs):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == docs.count()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r.size and len(r.positions) <= 3
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] for s in target)
    assert abs(sum(target.values()) - sum(size.values())) < 1
    assert mixing.mix_documents(docs).columns == docs.columns


def test_languages_of_unseen_texts(spark):
    made = {"en": "the and of to with from", "de": "der und die nicht sich auch"}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(made[k].split(), 30)), k) for i in range(40) for k in made]
    pieces = ["▁", *"abcdefghijklmnopqrstuvwxyz", "▁the", "▁d", "er", "ich", "▁und"]
    model = language.train(spark.createDataFrame(rows, "id long, text string, lang string"), pieces)
    asked = spark.createDataFrame([(1, "The with the"), (2, "nicht DIE"), (3, "12 !"), (4, None), (5, "x" * 500), (6, "½ Ⅷ x²"[:3])], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, pieces, *model).collect()}
    assert [found[i][0] for i in (1, 2, 3, 4, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values())


def test_forward_sums_all_segmentations():
    segmenter = language.Segmenter(["▁a", "b", "▁ab", "ab"])
    p = np.arange(1, 7)[:, None] / 100.0
    p[-1] = 0
    # "ab" is "▁a" + "b" or "▁ab".
    assert np.allclose(segmenter.likelihoods(["ab"], p), np.log(0.01 * 0.02 + 0.03))


def test_main_text_of_made_up_page():
    weight = html_extract.weights({})
    page = """<html><head><title>t</title></head><body><nav><a>Home</a></nav><article><h1>Big &amp; small</h1><p>One
      <b>two</b> three<div class="ad">Buy!</div><p>Of.</p><div class="comments"><p>Nice post</p></div></article><footer>x y</footer>"""
    assert html_extract.main_text(page, weight) == "Big & small\n\nOne two three\n\nOf."
    assert html_extract.main_text("<body><header>Site</header><p>Plain 3 < 4</p><script>var a='<p>'</script>", weight) == "Plain 3 < 4"
    assert html_extract.main_text(None, weight) == html_extract.main_text("<p></p>", weight) == ""


def test_surrogates_are_consistent(spark):
    # Made-up personal data; the second card number has a wrong check digit.
    rows = [(1, "Mail ann.b@corp.example.com or +1 (212) 555-0100, card 4111111111111111."), (2, "ann.b@corp.example.com; 4111111111111112; Frau Weber; 10.1.2.3"), (None, None)]
    found = {r.doc_id: r for r in pii.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    mail = re.findall(r"\S+@\S+\.net", found[1].text)[0]
    assert mail in found[2].text and "corp" not in found[1].text + found[2].text
    card = re.findall(r"\d{16}", found[1].text)[0]
    digits = [int(c) for c in reversed(card)]
    assert card != "4111111111111111" and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1].text) and "4111111111111112" in found[2].text
    assert re.search(r"Frau \w+na;", found[2].text) and "Weber" not in found[2].text
    assert (found[1].n_replaced, found[2].n_replaced, found[None].text) == (3, 3, None)


def test_quality_counts_match_brute_force():
    text = "a b c d e f a b c d e\nx #\nx #\n\n a"
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    assert quality_rules.base_counts(text) == (len(words), sum(map(len, words)), 2, 1, len(covered))
    assert quality_rules.base_counts(None) == (0, 0, 0, 0, 0)
    assert quality_rules.distance(np.array([1, 0]), np.array([[0, 5], [3, 3]])) < quality_rules.distance(np.array([1, 0]), np.array([[0, 5]])) == 1


def test_verdicts_cover_all_rows(docs):
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == docs.count() and not any(r.kept and r.base_failed for r in rows)


def test_quality_sample_on_held_out_labels(spark):
    rng = np.random.default_rng(3)
    good = [(i, " ".join(rng.choice(PROSE.split(), 60))) for i in range(0, 300, 2)]
    bad = [(i, " | ".join(rng.choice(PROSE.split(), 60)) + " $$$") for i in range(1, 60, 2)]
    docs = spark.createDataFrame(good + bad + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:100]], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_model.keep_good(docs, labels).collect()}
    assert {i for i, _ in good} <= kept and not kept & {i for i, _ in bad}


def test_similar_lines_are_dropped(spark):
    line = "this footer line is printed under every single page of the site"
    rows = [(1, f"first\n{line}"), (2, f"{line.upper()}\nother"), (3, line + "!" + "\nthis line is about something else entirely"), (4, None), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert {tuple(r) for r in found.collect()} == {(2, 0), (3, 0)}
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, found).collect()}[2] == "other"


def test_signatures_do_not_depend_on_neighbours():
    lines = ["abcdef", "a longer line of text", "abcde", "x" * 9]
    together = line_dedup.signatures(lines)
    assert all((line_dedup.signatures([t])[0] == k).all() for t, k in zip(lines, together))


def test_similar_lines_match_brute_force(spark):
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdefghij"), 5)) for _ in range(300)]
    rows = []
    for i in range(60):  # made-up lines, each with changed copies
        line = list(random.choice(words, random.integers(6, 40)))
        for _ in range(random.integers(1, 5)):
            line = [w if random.random() > 0.04 else random.choice(words) for w in line]
            rows.append((len(rows), " ".join(line)))
    shingles = [{t[i:i + 5] for i in range(len(t) - 4)} for _, t in rows]
    first = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    missed = {i for i, f in enumerate(first) if i != f} ^ {r.id for r in found.collect()}
    assert len(missed) <= 1  # banding finds a pair with probability 0.995


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (exact_dedup.duplicate_groups, simhash.near_duplicates, packing.pack_documents, mixing.plan_mix, mixing.mix_documents, line_dedup.repeated_lines, quality_rules.judge):
        assert job(none).count() == 0
    assert pii.replace_personal_data(none, "k").count() == 0


def test_reports_start_with_their_main_columns(spark, odd_dir):
    mix = mixing.source_mix(spark, odd_dir)
    assert mix.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert all(len(r.positions) == -(-r.taken // r.size) for r in mix.where("taken > 0").collect())
    quality = quality_rules.document_quality(spark, odd_dir)
    assert quality.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def test_common_words_count_in_capitals_of_any_script():
    histograms = quality_rules.Histograms(["и", "the"])
    assert histograms.of("И и The x")[quality_rules.CLASSES:].tolist() == [2, 1, 1]


def test_few_and_many_lines_are_joined_alike():
    rng = np.random.default_rng(9)
    words = PROSE.split()
    for n in (1, 2, 5, 30):
        base = rng.choice(words, 20)
        lines = [" ".join(np.where(rng.random(20) < 0.05, "other", base)) for _ in range(n)] + ["abcde", "abcdef"]
        assert list(line_dedup._joined_few(lines)) == list(line_dedup._joined_many(lines))


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_close_fingerprints_always_share_a_cell(spark, monkeypatch, radius):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**64, 60, dtype=np.uint64)
    for flips in range(radius + 2):
        near = values[:60].copy()
        for _ in range(flips):
            near ^= np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)
        values = np.concatenate([values, near])
    values = np.unique(values)
    rows = [(i, int(v)) for i, v in enumerate(values.view(np.int64))]
    links = simhash._links(spark.createDataFrame(rows, "node long, fp long"), radius)
    found = {r.node: r.component for r in connected_components(links, "node", "other").collect()}
    least = list(range(len(values)))
    near = [(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= radius]
    while any(least[i] != least[j] for i, j in near):
        for i, j in near:
            least[i] = least[j] = min(least[i], least[j])
    assert {i: c for i, c in enumerate(least)} == {i: found.get(i, i) for i in range(len(values))}
    assert len(simhash.cell_keys(3)) == 20


def test_quality_sample_of_a_given_size_follows_importance(spark, monkeypatch):
    ratios = spark.createDataFrame([(i, float(np.log(1 + i % 4))) for i in range(8000)], "id long, log_ratio double")
    monkeypatch.setattr(quality_model, "log_ratios", lambda *args: ratios)
    found = quality_model.resample(ratios, None, "id", temperature=1.0, size=400)
    counts = {round(r.log_ratio, 3): r["count"] for r in found.where("kept").groupBy("log_ratio").count().collect()}
    assert sum(counts.values()) == 400
    # Expected shares are close to 1 : 2 : 3 : 4.
    for k in range(4):
        assert abs(counts[round(float(np.log(1 + k)), 3)] - 40 * (k + 1)) < 35


def test_few_labels_keep_good_documents_that_have_none(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    fitted = labels.where("quality = 1 AND doc_id % 2 = 0")
    kept = {r.doc_id for r in quality_model.resample(docs, fitted).where("kept").collect()}
    good, bad = ({r.doc_id for r in labels.where(f"quality = {q} AND doc_id % 2 = 1").collect()} for q in (1, 0))
    assert len(good & kept) >= 0.9 * len(good) and len(bad & kept) <= 0.05 * len(bad)


def test_mix_is_listed_in_training_order(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    first = [r.positions[0] if r.positions else 2.0 for r in mixing.source_mix(spark, str(tmp_path)).collect()]
    assert first == sorted(first) and len(set(first)) > 2
