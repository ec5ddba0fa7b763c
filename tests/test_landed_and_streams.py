"""Landed JSON pages and the streaming jobs, on pages built here.

All page bodies and records below are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline import config as C
from meterline.plans.landed import clean_landed_rows
from meterline.plans.panel import read_clean_table
from meterline.sources import landed, snapshots
from meterline.sources.submissions import LANDED_PAGE_SCHEMA, SUBMISSION_SCHEMA
from meterline.streaming import ingest


def record(pid, **extra):
    r = {
        "property_id": pid,
        "year_ending": "2020-12-31T00:00:00.000",
        "primary_property_type": "Office",
        "energy_star_score": "50",
        "site_eui_kbtu_ft": "100.0",
        "natural_gas_use_kbtu": "1",
        "electricity_use_grid_purchase": "1",
        "total_ghg_emissions_metric": "1",
        "property_gfa_calculated": "1000",
        "default_values": "No",
        "temporary_values": "No",
    }
    r.update(extra)
    return r


def t(hour):
    return dt.datetime(2021, 5, 1, hour, 0, 0)


def pages_rows():
    good1 = json.dumps([record("a"), record("b", year_built=1950, energy_star_score=77, unknown_key="x")])
    good1_later = json.dumps([record("a", site_eui_kbtu_ft="120.0")])
    return [
        (1, 2020, 1, t(1), 503, '{"error":"busy"}'),
        (2, 2020, 1, t(2), 200, good1),
        (3, 2020, 2, t(3), 200, good1[:40]),  # truncated body
        (4, 2020, 2, t(4), 200, '{"not": "an array"}'),
        (5, 2020, 3, t(5), 200, good1),
        (6, 2020, 3, t(6), 200, good1_later),
        (7, 2020, 4, t(7), 200, json.dumps([record("c", site_eui_kbtu_ft=1.5e3, year_built=1.9e3)])),
        (8, 2020, 5, t(8), 200, "[]"),
        (9, 2020, 6, t(9), 200, json.dumps([record("d"), 5])),
    ]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(pages_rows(), LANDED_PAGE_SCHEMA)


def test_page_choice_and_quarantine(spark, pages):
    recs, quarantined = landed.parse_pages(pages)
    got = {(r.page_no, r.record_no): (r.page_id, r.property_id) for r in recs.collect()}
    assert got == {(1, 0): (2, "a"), (1, 1): (2, "b"), (3, 0): (6, "a"), (4, 0): (7, "c")}
    q = {r.page_id: (r.reason, r.page_recovered) for r in quarantined.collect()}
    assert q == {
        1: ("http_error", True),
        3: ("bad_json", False),
        4: ("bad_json", False),
        5: ("superseded", True),
        9: ("bad_json", False),
    }


def test_json_values_become_text(spark, pages):
    recs = landed.parse_pages(pages)[0]
    b = recs.where("property_id = 'b'").first()
    assert (b.year_built, b.energy_star_score, b.postcode) == ("1950", "77", None)
    c = recs.where("property_id = 'c'").first()
    assert (c.site_eui_kbtu_ft, c.year_built) == ("1500", "1900")


def weather(spark):
    return spark.createDataFrame(
        [(2020, "A", 1500, 4000, 62.0, 48.0)], "year int, station string, CDD int, HDD int, MeanMaxTemp double, MeanMinTemp double"
    )


def write_files(spark, rows, schema, folder, per_file):
    for i in range(0, len(rows), per_file):
        spark.createDataFrame(rows[i : i + per_file], schema).coalesce(1).write.parquet(f"{folder}/batch{i:05d}")


def test_landed_stream_survives_restart(spark, pages):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, sink, chk = f"{root}/src", f"{root}/sink", f"{root}/chk"
    rows = pages_rows()
    os.makedirs(src)
    write_files(spark, rows[:4], LANDED_PAGE_SCHEMA, f"{src}", 2)
    ingest.start_landed_ingest(spark, f"{src}/*", sink, chk, max_files=1).awaitTermination()
    partial = {(r.page_no, r.record_no) for r in ingest.current_landed_records(spark, sink).collect()}
    assert partial == {(1, 0), (1, 1)}
    write_files(spark, rows[4:], LANDED_PAGE_SCHEMA, f"{src}/later", 2)
    ingest.start_landed_ingest(spark, f"{src}/*", sink, chk, max_files=1).awaitTermination()
    ingest.start_landed_ingest(spark, f"{src}/later/*", sink, f"{root}/chk2", max_files=1).awaitTermination()
    got = sorted((r.page_no, r.record_no, r.page_id) for r in ingest.current_landed_records(spark, sink).collect())
    want = sorted((r.page_no, r.record_no, r.page_id) for r in landed.parse_pages(pages)[0].collect())
    assert got == want


def test_submission_count_stream_counts_late_rows_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late = dt.datetime(2018, 9, 12)
    rows = []
    for i in range(30):
        fetched = late if i % 10 == 0 else dt.datetime(2017, 5, 1 + i % 3, 12)
        rows.append((i, 2016, fetched, f"p{i % 7}") + (None,) * 20)
    write_files(spark, rows, SUBMISSION_SCHEMA, f"{root}/src", 8)
    sink = f"{root}/sink"
    ingest.start_submission_counts(spark, f"{root}/src/*", sink, f"{root}/chk", max_files=1).awaitTermination()
    ingest.start_submission_counts(spark, f"{root}/src/*", sink, f"{root}/chk", max_files=1).awaitTermination()
    got = {(r.fetch_day, r.n_rows, r.n_properties) for r in ingest.submission_counts(spark, sink).collect()}
    df = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    want = {
        (r.d, r.n, r.p)
        for r in df.groupBy(F.to_date("fetched_at").alias("d")).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("property_id").alias("p")
        ).collect()
    }
    assert got == want and any(d == late.date() for d, _, _ in got)


def test_clean_upsert_stream_ends_as_batch(spark, pages):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base_rows = [("a", 2020, 1.0), ("z", 2019, 2.0)]
    cols = {c: None for c in C.CLEAN_COLUMNS}
    base = spark.createDataFrame(
        [tuple({**cols, "property_id": p, "year": y, "site_eui": v}[c] for c in C.CLEAN_COLUMNS) for p, y, v in base_rows],
        "property_id string, year int, property_name string, bin_number string, borough string, city string, "
        "postcode string, primary_property_type string, year_built int, number_of_buildings int, "
        "energy_star_score double, site_eui double, site_energy_use double, natural_gas_use double, "
        "electricity_use double, total_ghg_emissions double, property_gfa double, parking_gfa double, "
        "leed_project int, CDD double, HDD double, MeanMaxTemp double, MeanMinTemp double",
    )
    snapshots.write_snapshot(base, f"{root}/base", partition_by=("year",))
    write_files(spark, pages_rows(), LANDED_PAGE_SCHEMA, f"{root}/src", 3)
    w = weather(spark)
    ingest.start_clean_upsert(
        spark, f"{root}/src/*", f"{root}/sink", f"{root}/chk", f"{root}/base", f"{root}/panel", w, max_files=1
    ).awaitTermination()
    final = read_clean_table(spark, snapshots.latest_snapshot(spark, f"{root}/panel"))
    got = {(r.property_id, int(r.year)): r.site_eui for r in final.collect()}
    batch = clean_landed_rows(landed.parse_pages(pages)[0], w)
    expect = {("z", 2019): 2.0}
    expect.update({(r.property_id, r.year): r.site_eui for r in batch.collect()})
    assert got == expect


def test_csv_hand_over_round_trip(spark):
    from meterline.sources.csv_files import CLEAN_SCHEMA, read_clean_csv, write_clean_csv

    # Made-up names with separators, quotes, line breaks, spaces and non-ASCII text.
    names = ['a, b', 'say "hi"', "two\nlines", "  padded  ", "東海 Lofts", "x" * 5000, None, ""]
    rows = []
    for i, name in enumerate(names):
        row = {f.name: None for f in CLEAN_SCHEMA.fields}
        row.update(property_id=str(i), year=2016 + i % 4, property_name=name, site_eui=1.5 * i, leed_project=i % 2)
        rows.append(tuple(row[f.name] for f in CLEAN_SCHEMA.fields))
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    path = write_clean_csv(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv")
    back = read_clean_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_landed_merge_is_idempotent(spark, sf_small):
    from meterline.plans.landed import upsert_clean_panel

    first = sorted(map(tuple, upsert_clean_panel(spark, sf_small).collect()), key=str)
    second = sorted(map(tuple, upsert_clean_panel(spark, sf_small).collect()), key=str)
    assert first == second and len({(r[0], r[1]) for r in first}) == len(first)


def test_clean_upsert_stream_resumes_after_stop(spark, pages):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = {c: None for c in C.CLEAN_COLUMNS}
    base = spark.createDataFrame(
        [tuple({**cols, "property_id": "z", "year": 2019, "site_eui": 2.0}[c] for c in C.CLEAN_COLUMNS)],
        "property_id string, year int, property_name string, bin_number string, borough string, city string, "
        "postcode string, primary_property_type string, year_built int, number_of_buildings int, "
        "energy_star_score double, site_eui double, site_energy_use double, natural_gas_use double, "
        "electricity_use double, total_ghg_emissions double, property_gfa double, parking_gfa double, "
        "leed_project int, CDD double, HDD double, MeanMaxTemp double, MeanMinTemp double",
    )
    snapshots.write_snapshot(base, f"{root}/base", partition_by=("year",))
    rows, w = pages_rows(), weather(spark)
    args = (f"{root}/src/*", f"{root}/sink", f"{root}/chk", f"{root}/base", f"{root}/panel", w)
    write_files(spark, rows[:5], LANDED_PAGE_SCHEMA, f"{root}/src", 5)
    ingest.start_clean_upsert(spark, *args, max_files=1).awaitTermination()
    write_files(spark, rows[5:], LANDED_PAGE_SCHEMA, f"{root}/src/more", 2)
    ingest.start_clean_upsert(spark, *args, max_files=1).awaitTermination()
    final = read_clean_table(spark, snapshots.latest_snapshot(spark, f"{root}/panel"))
    got = {(r.property_id, int(r.year)): r.site_eui for r in final.collect()}
    expect = {("z", 2019): 2.0}
    expect.update({(r.property_id, r.year): r.site_eui for r in clean_landed_rows(landed.parse_pages(pages)[0], w).collect()})
    assert got == expect


def test_page_bodies_keep_digits_and_reject_invalid_json():
    # Made-up bodies.
    spelled = {"1.5e-11": "0.000000000015", "12.0": "12", "12.50": "12.50", "1E3": "1000", "12345678901234567890123456789012345678901234567": "12345678901234567890123456789012345678901234567"}
    for number, text in spelled.items():
        assert landed.parse_body(f'[{{"property_id": {number}}}]')[0][landed.RAW_FIELDS.index("property_id")] == text
    assert landed.parse_body('[{"property_id": "a", "property_id": "b"}]')[0][landed.RAW_FIELDS.index("property_id")] == "b"
    assert landed.parse_body("[]") == []
    for bad in ('[{"property_id":"c"}] trailing', "[1]", '{"a": 1}', "[{}", "[NaN]", "", None):
        assert landed.parse_body(bad) is None


def test_quarantine_stream_equals_the_batch_list(spark, pages):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = pages_rows()
    args = (f"{root}/src/*", f"{root}/sink", f"{root}/chk")
    write_files(spark, rows[:5], LANDED_PAGE_SCHEMA, f"{root}/src", 2)
    ingest.start_landed_ingest(spark, *args, max_files=1).awaitTermination()
    # Page 3's first fetch is in use until the second one arrives.
    assert {r.page_id for r in ingest.landed_quarantine(spark, f"{root}/sink").collect()} == {1, 3, 4}
    write_files(spark, rows[5:], LANDED_PAGE_SCHEMA, f"{root}/src/more", 3)
    ingest.start_landed_ingest(spark, f"{root}/src/more/*", f"{root}/sink", f"{root}/chk2").awaitTermination()
    got = sorted(map(tuple, ingest.landed_quarantine(spark, f"{root}/sink").collect()))
    assert got == sorted(map(tuple, landed.parse_pages(pages)[1].collect()))


def test_half_committed_counts_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, 2016, dt.datetime(2017, 5, 1), f"p{i}") + (None,) * 20 for i in range(6)]
    batch = spark.createDataFrame(rows, SUBMISSION_SCHEMA)
    ingest.write_count_batch(batch.where("source_order < 4"), root, 0)
    ingest.write_count_batch(batch.where("source_order >= 4"), root, 1)
    # A later attempt of batch 0 that stopped before its commit left part of its rows.
    broken = snapshots.new_version(spark, f"{root}/partials/0")
    spark.read.parquet(f"{root}/partials/1/v=0000000001").write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert [(r.n_rows, r.n_properties) for r in ingest.submission_counts(spark, root).collect()] == [(6, 6)]
    ingest.write_count_batch(batch.where("source_order < 4"), root, 0)
    assert [(r.n_rows, r.n_properties) for r in ingest.submission_counts(spark, root).collect()] == [(6, 6)]


def test_merges_write_only_touched_years_and_versions_increase(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "key string, value int, year int"
    paths = [snapshots.write_snapshot(spark.createDataFrame([("a", 1, 2019), ("a", n, 2020), ("b", n, 2020)], schema), f"{root}/base", ("year",)) for n in range(3)]
    assert snapshots.latest_snapshot(spark, f"{root}/base") == paths[2]
    for value in (7, 8):
        incoming = spark.createDataFrame([("a", value, 2020), ("c", value, 2021), ("d", value, None)], schema)
        merged = snapshots.merge_into_snapshot(paths[2], incoming, f"{root}/merged", ["key", "year"], "year")
        assert not os.path.exists(f"{merged}/year=2019") and merged == snapshots.latest_snapshot(spark, f"{root}/merged")
        rows = snapshots.read_partitions(spark, snapshots.partitions(spark, merged)).select("key", "value", "year").collect()
        assert sorted(map(tuple, rows), key=str) == sorted([("a", 1, 2019), ("a", value, 2020), ("b", 2, 2020), ("c", value, 2021), ("d", value, None)], key=str)


def test_rows_of_a_corrected_page_leave_the_panel(spark, pages, sf_small, monkeypatch):
    from meterline.plans import landed as plan
    from meterline.plans import panel

    first = landed.parse_pages(pages)[0]
    found = []
    for records in (first, first.where("property_id != 'b'")):
        monkeypatch.setattr(plan, "landed_records", lambda spark, data_dir, r=records: r)
        found.append({r.property_id for r in plan.merged_panel(spark, sf_small).where("year = 2020").collect()})
    assert found[0] - found[1] == {"b"} and found[1]
    assert panel.clean_panel(spark, sf_small).where("year = 2020").count() == 0
