"""Surrogates for more values than the shortest ones can serve."""

import re
from itertools import product

from pyspark.sql import functions as F

from meterline.llm import pii

concat_ws = F.concat_ws


def test_surrogates_suffice_for_many_short_values(spark):
    # Made-up names, addresses and numbers.
    names = [("surname " + "".join(p).capitalize(), "surname") for p in product("abcdefghijklmnopqr", repeat=3)][:5000]
    emails = [(f"a@site{i}.example.com", "email") for i in range(7000)]
    phones = [(f"+1 {i // 100:02} {i % 100:02}", "phone") for i in range(6000)]
    values = names + emails + phones
    found = pii.surrogates(spark.createDataFrame(values, "value string, kind string"), "k").collect()
    drawn = {r.surrogate for r in found}
    assert len(found) == len(drawn) == len(values) and not drawn & {v for v, _ in values}


def test_surnames_keep_their_surrogate(spark):
    # Made-up people.
    texts = ["Mr John Smith met Mrs Anna Smith.", "Then Mr. Smith left; Mr Smiths stayed with Mr Anna John.", "Госпожа Анна Иванова и Госпожа Иванова"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.text, r.n_replaced) for r in pii.replace_personal_data(docs, "k").collect()}
    john, smith, anna, smith2 = re.fullmatch(r"Mr (\w+) (\w+) met Mrs (\w+) (\w+)\.", found[0][0]).groups()
    smith3, smiths, _, surname_john = re.fullmatch(r"Then Mr\. (\w+) left; Mr (\w+) stayed with Mr (\w+) (\w+)\.", found[1][0]).groups()
    assert smith == smith3 and smith2 == smith + "a" and len({john, smith, anna, smiths, surname_john, "John", "Smith", "Anna"}) == 8
    first, ivanova, ivanova2 = re.fullmatch(r"Госпожа ([а-яА-Я]+) ([а-яА-Я]+) и Госпожа ([а-яА-Я]+)", found[2][0]).groups()
    assert ivanova == ivanova2 != "Иванова" and first.endswith("на") and [n for _, n in found.values()] == [2, 3, 2]


def test_addresses_never_run_out(spark, monkeypatch):
    # As if every address of the reserved network were taken.
    taken = F.lit("240.0.0.1")
    monkeypatch.setattr(pii.F, "concat_ws", lambda sep, *parts: taken if sep == "." else concat_ws(sep, *parts))
    found = pii.surrogates(spark.createDataFrame([(f"10.0.0.{i}", "ip") for i in range(20)], "value string, kind string"), "k").collect()
    assert len({r.surrogate for r in found}) == 20
