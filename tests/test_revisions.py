"""Corrections of submissions against a plain walk through each history."""

import random

import pytest

from meterline import config as C
from meterline.plans.revisions import FIELDS, revisions
from meterline.sources.submissions import SUBMISSION_SCHEMA


def walk(rows):
    histories = {}
    for row in sorted(rows):
        histories.setdefault((row[1], row[3]), []).append(dict(zip(C.RAW_FIELDS, row[3:])))
    for (year, owner), history in histories.items():
        for field in FIELDS:
            values = [r[field] for r in history]
            changes = sum(a != b for a, b in zip(values, values[1:]))
            if changes:
                gap = values[0] in (None, C.SENTINEL) and values[-1] not in (None, C.SENTINEL)
                yield year, owner, field, len(values), changes, values[0], values[-1], gap


@pytest.mark.parametrize("stretch", [7, 100_000])
def test_changes_match_a_walk_through_each_history(spark, stretch):
    rng = random.Random(3)
    rows = []
    for order in range(400):
        owner = "bulk" if order % 3 else f"p{rng.randrange(9)}"
        rows.append((order, rng.choice((2016, 2017)), None, owner, *(rng.choice(("a", "a", "a", None, C.SENTINEL)) if i < 4 else "same" for i in range(20))))
    got = revisions(spark.createDataFrame(rows, SUBMISSION_SCHEMA).repartition(4), stretch).collect()
    assert sorted(map(tuple, got), key=str) == sorted(walk(rows), key=str)
