"""Reports that compare buildings, on small panels made up here."""

import random
from collections import defaultdict

import numpy as np
import pytest

from meterline.operators import ranking
from meterline.sources.csv_files import CLEAN_SCHEMA
from meterline.sources.submissions import read_weather


def panel_of(spark, rows):
    """Clean panel rows from the columns that a test cares about."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in CLEAN_SCHEMA) for r in rows], CLEAN_SCHEMA).repartition(3)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_counts_below_match_sorting(spark):
    rng = np.random.default_rng(2)
    rows = [("big" if i % 10 else None, float(rng.integers(0, 400)), i) for i in range(3000)] + [("one", 5.0, 1), ("big", None, 1)]
    counts = by_key(ranking.counts_below(spark.createDataFrame(rows, "g string, v double, i int").repartition(4), ["g"], "v"), "g", "v")
    groups = defaultdict(list)
    for g, v, _ in rows:
        if v is not None:
            groups[g].append(v)
    assert {(g, v): (groups[g].count(v), sum(x < v for x in groups[g]), len(groups[g])) for g in groups for v in set(groups[g])} == {
        k: (r.n, r.below, r.total) for k, r in counts.items()
    }


def test_weather_file_with_mark_quotes_and_missing_values(spark, tmp_path):
    lines = ["year,station,CDD,HDD,MeanMaxTemp,MeanMinTemp", "2019,NA,NA,4000,60.5,NA", '2019," a ""b"", c\r\nd",1,2,NA,-1.25', '2020,"",1,2,3.5,4.0', "2020,plain\\x,1,2,3.0,4.0"]
    path = tmp_path / "weather.csv"
    path.write_bytes(b"\xef\xbb\xbf" + "\r\n".join(lines).encode())
    assert sorted(map(tuple, read_weather(spark, str(path)).collect()), key=str) == sorted([
        (2019, "NA", None, 4000, 60.5, None), (2019, ' a "b", c\r\nd', 1, 2, None, -1.25), (2020, "", 1, 2, 3.5, 4.0), (2020, "plain\\x", 1, 2, 3.0, 4.0),
    ], key=str)
