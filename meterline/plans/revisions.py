"""How properties corrected what they had submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import config as C
from meterline.sources.submissions import read_submissions, table_path

HISTORY = ("dataset_year", "property_id")
FIELDS = tuple(f for f in C.RAW_FIELDS if f != "property_id")

# Submissions in download order whose neighbours one task compares. A longer
# history is cut, and the cuts are compared afterwards.
STRETCH = 100_000


def revisions(raw: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per history and raw field whose value changes at least once.

    A history is all submissions of one dataset year and property in download
    order. A submission changes a field if its text differs from the one directly
    before; null equals null. ``fills_gap`` marks a value that was missing first and
    is known at last. A property with very many submissions is spread over tasks.
    """
    differs = ", ".join(f"int(NOT (now[{i}] <=> before[{i}]))" for i in range(len(FIELDS)))
    none = F.array_repeat(F.lit(0), len(FIELDS))

    def changes(now: str, before: str):
        """1 for each field that differs, all 0 where nothing came before."""
        text = differs.replace("now", now).replace("before", before)
        return F.when(F.col(before).isNotNull(), F.expr(f"array({text})")).otherwise(none)

    def summed(column: str):
        return F.expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(len(FIELDS)))})")

    rows = raw.select(*HISTORY, "source_order", F.floor(F.col("source_order") / stretch).alias("part"), F.array(*FIELDS).alias("now"))
    near = Window.partitionBy(*HISTORY, "part").orderBy("source_order")
    parts = rows.withColumn("before", F.lag("now").over(near)).withColumn("changed", changes("now", "before")).groupBy(*HISTORY, "part").agg(
        F.count(F.lit(1)).alias("n"), summed("changed").alias("changed"),
        F.min_by("now", "source_order").alias("first"), F.max_by("now", "source_order").alias("last"),
    )
    whole = parts.withColumn("earlier", F.lag("last").over(Window.partitionBy(*HISTORY).orderBy("part"))).withColumn("cut", changes("first", "earlier"))
    found = whole.groupBy(*HISTORY).agg(
        F.sum("n").alias("n_submissions"), summed("changed").alias("within"), summed("cut").alias("between"),
        F.min_by("first", "part").alias("first"), F.max_by("last", "part").alias("last"),
    )
    each = ", ".join(f"struct('{f}' AS field, within[{i}] + between[{i}] AS n_changes, first[{i}] AS first_value, last[{i}] AS last_value)" for i, f in enumerate(FIELDS))
    missing = lambda c: F.col(c).isNull() | (F.col(c) == C.SENTINEL)
    return found.select(*HISTORY, "n_submissions", F.expr(f"inline(array({each}))")).where("n_changes > 0").select(
        *HISTORY, "field", "n_submissions", "n_changes", "first_value", "last_value", (missing("first_value") & ~missing("last_value")).alias("fills_gap")
    )


def submission_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of first submissions, which are the only ones that the clean panel uses."""
    return revisions(read_submissions(spark, table_path(data_dir, "energy_submissions")))
