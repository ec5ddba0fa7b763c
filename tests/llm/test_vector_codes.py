"""Vector codes against a brute-force version on small made-up vectors."""

import numpy as np
import pytest

from meterline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[:2]))
    points = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 256).astype(int).reshape(len(kept), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        gaps = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        chosen = gaps.argmin(axis=2)
        for p, k in np.ndindex(books.shape[:2] if step < rounds else (0, 0)):
            near = points[chosen[:, p] == k, p]
            if len(near):
                books[p, k] = near.sum(axis=0) // len(near)
    return books, [(r[0], r[2], "".join(f"{c:02x}" for c in chosen[i]), int(gaps[i].min(axis=1).sum())) for i, r in enumerate(kept)]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.mark.parametrize("parts, entries, rounds", [(4, 16, 2), (2, 200, 1), (8, 1, 3)])
def test_codes_match_brute_force(spark, monkeypatch, parts, entries, rounds):
    monkeypatch.setattr(vector_codes, "SHELF", 100)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(i % 5, 1, 16).round(2).tolist(), i % 3, "") for i in range(500)]
    same = rows[7][1]
    rows += [(1000 + i, same, None, "") for i in range(150)] + [(3, same, 1, ""), (3, same, 1, ""), (None, same, 1, "")]
    rows += [(2000, None, 1, ""), (2001, [None] * 16, 1, ""), (2002, [float("nan")] + same[1:], 1, ""), (-1, [float("inf")] + same[1:], 1, "")]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds, carry=("label",))
    want_books, want = brute_force(rows, parts, entries, rounds)
    assert np.array_equal(books, want_books)
    assert ordered(tuple(r) for r in found.collect()) == ordered(want)


def test_few_vectors_and_none(spark):
    rows = [(2, [0.5] * 4, 1, ""), (1, [-1.0] * 4, 1, ""), (5, [1.0], 1, "")]
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == [(1, "0000", 0), (2, "0101", 0)]
    assert books.tolist() == [[[-256] * 2, [128] * 2]] * 2
    found, books = vector_codes.compress(spark.createDataFrame([], SCHEMA), carry=("label",))
    assert found.columns == ["vec_id", "label", "code", "error"] and found.count() == books.size == 0


def test_large_components_keep_exact_distances():
    rng = np.random.default_rng(4)
    for scale in (3, 2**27):
        points, entries = (rng.integers(-scale, scale, (n, 4)) for n in (200, 20))
        gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
        boxes = vector_codes.Boxes(points)
        chosen, distance = (a.reshape(-1)[:200] for a in boxes.nearest(entries))
        assert np.array_equal(chosen, gaps.argmin(axis=1)[boxes.order]) and np.array_equal(distance, gaps.min(axis=1)[boxes.order])


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_errors_add_up_per_label(spark, odd_dir):
    rows = vector_codes.embedding_codes(spark, odd_dir).collect()
    vectors = {r.vec_id: r.label for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding IS NOT NULL").collect()}
    assert {r.vec_id for r in rows} == set(vectors) and len({r.codebooks_sha256 for r in rows}) == 1
    totals = {}
    for r in rows:
        totals[vectors[r.vec_id]] = totals.get(vectors[r.vec_id], 0) + r.error
    assert all(r.label_error == totals[vectors[r.vec_id]] and len(r.code) == 32 for r in rows)
