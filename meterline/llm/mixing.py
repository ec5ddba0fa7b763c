"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterline.llm.common import NOT_SPACES, checkpointed, read_table

# Weights that the sources get in turn, in the order of their names.
WEIGHTS = (1.0, 2.0, 3.0)

# How a source's share develops from the start of training to its end, for each
# weight: light sources fade out while heavy ones grow.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))

MAX_REPEATS = 3

# Documents whose running total one task computes.
BUCKET_ROWS = 50_000


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives: (source, source_size, turn, target).

    ``sources`` has one row per source with its ``source_size``. All sizes
    together are shared out by weight. A source stops at ``max_repeats`` times
    its size and the others share the excess by weight, until none is above.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    ceiling = F.col("source_size") * float(max_repeats)
    ranked = sources.withColumn("turn", turn).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") + 1))
    # Sources reach their ceiling in the order of ceiling per weight. If those
    # before a source are full, the rest share ``level`` words per unit of weight;
    # this grows until the first source that stays below its ceiling.
    by_ceiling = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("ceiling").over(by_ceiling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_ceiling.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("ceiling", ceiling).withColumn("level", (F.sum("source_size").over(everything) - full) / sharing)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", "turn", F.least("ceiling", F.col("level") * F.col("weight")).alias("target")
    )


def _moment(share: Column, turn: Column, schedules: Sequence[tuple[float, float]]) -> Column:
    """When in training (0 to 1) a source has given this share of its words.

    A schedule runs straight from its first to its last rate. Its integral up to
    time t is ``first t + (last - first) t^2 / 2``; this solves for t.
    """
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), turn + 1)
    first, last = pick([float(a) for a, _ in schedules]), pick([float(b) for _, b in schedules])
    given = share * (first + last) / 2
    return F.least(F.lit(1.0), 2 * given / (first + F.sqrt(first * first + 2 * (last - first) * given)))


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[tuple[float, float]] = SCHEDULES,
    max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: what the mix takes of it and when.

    Each source is read in a fixed random order, again and again, until its
    target is met. ``taken`` counts the words taken of a document; only the
    document at which the target is met may be taken in part. ``positions`` has
    the moment (0 to 1) of each of its copies. A null text has no words; null
    sources form one source, the last. Rows that repeat an id are taken each on
    their own. Empty sources and empty tables give zero targets or no rows.
    """
    words = F.regexp_count(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit(NOT_SPACES)).cast("long")
    sized = checkpointed(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), words.alias("size"),
        F.xxhash64(F.lit("mix"), F.col(id_col)).alias("order"),
    ))
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    # Running totals of a source come from bucket totals and, within a bucket, a
    # window, so that a source of any size is spread over many tasks.
    buckets = max(1, -(-sized.count() // BUCKET_ROWS)) * 8
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("order", 24), F.lit(buckets)).cast("int"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        "source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    starts = starts.alias("a").join(sources.alias("b"), F.expr("a.source <=> b.source")).select("a.*", "source_size", "turn", "target")
    within = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("a")
        .join(starts.alias("b"), F.expr("a.source <=> b.source AND a.bucket = b.bucket"))
        .select("a.id", "a.source", "a.size", "source_size", "turn", "target", (F.col("within") + F.col("start")).alias("offset"))
    )
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    begins = lambda k: F.col("offset") + k * F.col("source_size")
    part = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - begins(k)))
    share = lambda k: F.least(F.lit(1.0), begins(k) / F.col("target"))
    return placed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        F.aggregate(rounds, F.lit(0).cast("long"), lambda total, k: total + part(k)).alias("taken"),
        F.transform(F.filter(rounds, lambda k: part(k) > 0), lambda k: _moment(share(k), F.col("turn"), schedules)).alias("positions"),
    )


def in_training_order(rows: DataFrame, *moments: Column | str) -> DataFrame:
    """Rows range-sorted by the moment at which training reaches them."""
    return rows.repartitionByRange(*moments).sortWithinPartitions(*moments)


def mix_documents(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The documents as training reads them: repeated, left out and ordered.

    A document appears once for each copy that ``plan_mix`` takes; rows are
    range-sorted by the moment at which training reaches them. Texts stay whole,
    so a source may exceed its target by part of one document. Documents without
    words or without an id, and all but one row of those that repeat an id, are left out.
    """
    plan = plan_mix(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("__id")).agg(F.max("positions").alias("__at"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("__id")).dropDuplicates(["__id"])
    copies = rows.join(plan, "__id").select("row", F.explode("__at").alias("at"))
    return in_training_order(copies, "at").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, its source's target, and
    when training reaches each copy; in the order of first use, unused ones last."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return in_training_order(plan, F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
