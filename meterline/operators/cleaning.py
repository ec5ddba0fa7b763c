"""Cleaning operators: first submission, quality rule, rare types, parsing,
weather enrichment and the outlier cutoff.

Every function takes and returns DataFrames and is lazy unless stated. The
rules run on the raw text before numbers are parsed, so the sentinel text is
told apart from a null and a cast never sees it.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import config as C
from meterline.functions import text
from meterline.operators.joins import sized


# What makes two submissions repeats of each other.
FIRST_KEYS = ["dataset_year", "property_id"]


def keep_first(df: DataFrame, keys: list[str], order_col: str, count_col: str | None = None) -> DataFrame:
    """One row per key: the whole row with the smallest ``order_col``.

    Written as an aggregation of ``min(struct(order, ...))`` rather than a
    window, so each map task collapses its own repeats before the shuffle: a
    key that holds a third of all rows still sends one row per task. With
    ``count_col`` the number of rows of each key comes along.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [F.min(F.struct(order_col, *rest)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in [order_col] + rest]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols).select(*df.columns, *([count_col] if count_col else []))


def failed_quality_rule(
    sentinel_fields=C.SENTINEL_RULE_FIELDS, flag_fields=C.FLAG_RULE_FIELDS, sentinel: str = C.SENTINEL
) -> Column:
    """Name of the first field that rejects the row, or null when it passes.

    A sentinel field rejects when null or exactly the sentinel; a flag field
    when null or exactly ``Yes``. Comparisons are exact text.
    """
    branches = [(text.is_missing(f, sentinel), f) for f in sentinel_fields]
    branches += [(text.is_null_or(f, C.FLAG_REJECT), f) for f in flag_fields]
    expr = F.when(branches[0][0], F.lit(branches[0][1]))
    for cond, name in branches[1:]:
        expr = expr.when(cond, F.lit(name))
    return expr


def passes_quality(**kwargs) -> Column:
    return failed_quality_rule(**kwargs).isNull()


def fuel_present(gas: str = "natural_gas_use_kbtu", electricity: str = "electricity_use_grid_purchase") -> Column:
    """Gas and electricity text both non-null; the sentinel text counts as present."""
    return F.col(gas).isNotNull() & F.col(electricity).isNotNull()


def missing_fuel(gas: str = "natural_gas_use_kbtu", electricity: str = "electricity_use_grid_purchase") -> Column:
    g, e = F.col(gas).isNull(), F.col(electricity).isNull()
    return F.when(g & e, "both").when(g, "gas").when(e, "electricity")


def type_label_map(
    first_rows: DataFrame,
    type_col: str = C.TYPE_COLUMN,
    max_rows: int = C.RARE_TYPE_MAX_ROWS,
) -> DataFrame:
    """(raw_label, n_rows, final_label) for every exact label, null included.

    Labels with ``max_rows`` rows or fewer become ``Other``; then the French
    label is renamed, so a rare French label also ends as ``Other``.
    """
    counts = first_rows.groupBy(F.col(type_col).alias("raw_label")).agg(F.count(F.lit(1)).alias("n_rows"))
    collapsed = F.when(F.col("n_rows") <= max_rows, F.lit(C.OTHER_LABEL)).otherwise(F.col("raw_label"))
    final = F.when(collapsed == F.lit(C.FRENCH_LABEL), F.lit(C.FRENCH_LABEL_FIX)).otherwise(collapsed)
    return counts.withColumn("final_label", final)


def relabel_types(df: DataFrame, labels: DataFrame, type_col: str = C.TYPE_COLUMN) -> DataFrame:
    """Replace each row's type by its final label (null labels match each other).

    The label table has one row per distinct label.
    """
    small = labels.select("raw_label", "final_label")
    joined = df.join(small, df[type_col].eqNullSafe(small["raw_label"]), "left")
    return joined.withColumn(type_col, F.col("final_label")).drop("raw_label", "final_label")


def title_case_columns(df: DataFrame, columns: list[str], source: DataFrame | None = None) -> DataFrame:
    """Replace text columns by their title case.

    Place names repeat across many rows, so each distinct text is title-cased
    once and joined back. ``source`` may name a cheaper table that holds at least
    the texts of ``df``.
    """
    values = (source or df).select(F.explode(F.array(*[F.col(c) for c in columns])).alias("_raw")).where("_raw IS NOT NULL").distinct()
    lookup = sized(values.select("_raw", text.title_case("_raw").alias("_title")))
    out = df
    for c in columns:
        m = lookup.withColumnRenamed("_raw", f"_raw_{c}").withColumnRenamed("_title", f"_title_{c}")
        out = out.join(m, out[c] == m[f"_raw_{c}"], "left").withColumn(c, F.col(f"_title_{c}")).drop(
            f"_raw_{c}", f"_title_{c}"
        )
    return out


def parse_clean_fields(df: DataFrame, fields=C.CLEAN_FIELDS) -> DataFrame:
    """Project raw text fields to the clean names and types."""
    return df.select(*clean_fields(fields))


def clean_fields(fields=C.CLEAN_FIELDS, title: bool = True) -> list[Column]:
    """Raw text fields under their clean names and types (without ``title``, the
    title-case fields stay as they are)."""
    cols = []
    for name, raw, kind in fields:
        c = F.col(raw)
        if kind == "title" and not title:
            pass
        elif kind == "year":
            c = text.year_prefix(c)
        elif kind == "int":
            c = text.parse_int(c)
        elif kind == "double":
            c = text.parse_double(c)
        elif kind == "title":
            c = text.title_case(c)
        elif kind == "parking":
            c = text.default_missing(c, 0.0)
        elif kind == "leed":
            c = text.flag_present(c)
        cols.append(c.alias(name))
    return cols


def weather_year_means(weather: DataFrame, measures=C.WEATHER_MEASURES) -> DataFrame:
    """One row per year: unweighted means over the station rows, nulls skipped."""
    return weather.groupBy("year").agg(
        *[F.avg(F.col(m).cast("double")).alias(m) for m in measures],
        F.count(F.lit(1)).alias("n_rows"),
    )


def attach_weather(df: DataFrame, weather: DataFrame, measures=C.WEATHER_MEASURES) -> DataFrame:
    """Left join of the yearly weather means; unknown years get nulls.

    The means have one row per distinct weather year.
    """
    means = sized(weather_year_means(weather, measures).drop("n_rows"))
    return df.join(means, "year", "left")


def below_cutoff(c: str = C.TARGET, cutoff: float = C.EUI_CUTOFF) -> Column:
    """The outlier rule, compared as numbers: keep values strictly below the cutoff."""
    return F.col(c) < F.lit(cutoff)


def stage(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate result.

    With a shared checkpoint folder the rows are written there, so a lost
    executor never forces the upstream shuffle to run again; without one they
    are kept in memory and on disk, recomputable from lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class CleanRun:
    """The steps of one cleaning run over a raw submissions table.

    ``first`` is the first submission per (dataset_year, property_id). All steps
    are lazy plans over the raw table; only the type labels and the place names,
    which have a row per distinct text, are computed once and joined.
    """

    def __init__(self, raw: DataFrame, weather: DataFrame, order_col: str = "source_order"):
        self.raw = raw
        self.weather = weather
        self.order_col = order_col
        self.first = keep_first(raw, FIRST_KEYS, order_col, count_col="n_submissions")
        self._labels: DataFrame | None = None

    def labels(self) -> DataFrame:
        """Every raw type label with its count and final label."""
        if self._labels is None:
            typed = self.raw.select(*FIRST_KEYS, self.order_col, C.TYPE_COLUMN)
            self._labels = sized(type_label_map(keep_first(typed, FIRST_KEYS, self.order_col)))
        return self._labels

    def quality_passed(self) -> DataFrame:
        return self.first.where(passes_quality())

    def fuel_kept(self) -> DataFrame:
        """First submissions that pass the quality rule and name both fuels, parsed
        but for their labels and place names.

        To find them, a rejected submission only needs its place in the order, so
        the rules run before rows are dealt out by property, and its fields stay behind.
        """
        fields = clean_fields([f for f in C.CLEAN_FIELDS if f[0] != "property_id"], title=False)
        row = F.when(passes_quality() & fuel_present(), F.struct(*fields)).alias("_row")
        first = keep_first(self.raw.select(*FIRST_KEYS, self.order_col, row), FIRST_KEYS, self.order_col)
        return first.where("_row IS NOT NULL").select("property_id", "_row.*")

    def before_cutoff(self) -> DataFrame:
        """The clean panel with every rule applied except the EUI cutoff."""
        relabelled = relabel_types(self.fuel_kept(), self.labels())
        titled = title_case_columns(relabelled, [name for name, _, kind in C.CLEAN_FIELDS if kind == "title"], source=self.raw)
        return attach_weather(titled, self.weather).select(*C.CLEAN_COLUMNS)

    def clean(self) -> DataFrame:
        return self.before_cutoff().where(below_cutoff())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
