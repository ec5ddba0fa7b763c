"""Lines of any length that repeat."""

from meterline.llm import line_dedup


def test_short_lines_are_dropped(spark):
    rows = [(1, "All rights reserved.\nok\n---\none"), (2, "two\nall rights reserved.\n---\nOK"), (3, "no\nall rights reserved!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(2, 1), (2, 3), (3, 1)}


def test_documents_come_back_without_repeated_lines(spark, tmp_path):
    rows = [(1, "Menu\nfirst text"), (2, "menu\nsecond page\nMENU"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.document_lines(spark, str(tmp_path)).collect()}
    assert found == {1: ("Menu\nfirst text", []), 2: ("second page", [0, 2]), 3: (None, [])}
