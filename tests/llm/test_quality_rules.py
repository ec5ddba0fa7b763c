"""Statistics of the quality rules over whole collections."""

from meterline.llm import quality_rules


def test_common_words_come_from_all_documents(spark):
    docs = spark.createDataFrame([(i, f"w{i}", "en") for i in range(1500)], "id long, text string, lang string")
    assert len(quality_rules.common_words(docs, words=1500)) == 1500
