"""Model design: numeric predictors plus indicators of the property type.

The levels are the distinct non-null types of the modelling rows in code
point order; the first level is dropped, so a row of that type has all
indicators 0. The design is one expression per column, evaluated by Spark on
every row; no row-wise Python is involved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline import config as C
from meterline.operators.forests import Indicators

MAX_LEVELS = 10_000


@dataclass
class Design:
    levels: list[str]
    type_col: str = C.TYPE_COLUMN
    leading: tuple[str, ...] = C.LEADING_NUMERIC
    trailing: tuple[str, ...] = C.TRAILING_NUMERIC

    @property
    def indicator_names(self) -> list[str]:
        return [f"{self.type_col}{lvl}" for lvl in self.levels[1:]]

    @property
    def names(self) -> list[str]:
        return list(self.leading) + self.indicator_names + list(self.trailing)

    @property
    def kinds(self) -> list[str]:
        return ["numeric"] * len(self.leading) + ["indicator"] * (len(self.levels) - 1) + ["numeric"] * len(self.trailing)

    def columns(self) -> list[Column]:
        t = F.col(self.type_col)
        ind = [F.when(t == F.lit(lvl), F.lit(1.0)).otherwise(F.lit(0.0)) for lvl in self.levels[1:]]
        return (
            [F.col(c).cast("double") for c in self.leading]
            + ind
            + [F.col(c).cast("double") for c in self.trailing]
        )

    def complete(self) -> Column:
        """True when the row can be scored: numeric predictors non-null, type a known level."""
        ok = F.col(self.type_col).isin(*self.levels) if self.levels else F.lit(False)
        for c in list(self.leading) + list(self.trailing):
            ok = ok & F.col(c).isNotNull()
        return F.coalesce(ok, F.lit(False))

    def features_array(self) -> Column:
        return F.when(self.complete(), F.array(*self.columns()))

    @property
    def indicators(self) -> Indicators:
        return Indicators(self.levels[1:], len(self.leading))

    def numbers(self) -> list[Column]:
        return [F.col(c).cast("double") for c in self.leading + self.trailing]

    def features_parts(self) -> Column:
        """The numeric predictors and the type, from which forests derive the indicators."""
        return F.when(self.complete(), F.struct(F.array(*self.numbers()).alias("numbers"), F.col(self.type_col).alias("level")))

    def features_vector(self) -> Column:
        return F.when(self.complete(), array_to_vector(F.array(*self.columns())))


def design_from_rows(rows: DataFrame, type_col: str = C.TYPE_COLUMN) -> Design:
    """Levels from the distinct non-null types of ``rows``, sorted by code point."""
    found = rows.where(F.col(type_col).isNotNull()).select(type_col).distinct().limit(MAX_LEVELS + 1).collect()
    if len(found) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} levels of {type_col}")
    return Design(sorted(r[0] for r in found), type_col)
