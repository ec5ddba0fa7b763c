"""Column expressions for raw text fields: missing values, parsing, case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.config import SENTINEL

# Runs of letters (any script) and runs of everything else.
_RUN_PATTERN = r"(\p{L}+|[^\p{L}]+)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """Null or exactly the sentinel text (exact match: case and spaces count)."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(sentinel))


def is_null_or(c: str | Column, value: str) -> Column:
    c = col_of(c)
    return c.isNull() | (c == F.lit(value))


def parse_double(c: str | Column) -> Column:
    """Decimal text to double; the sentinel and unparseable text give null."""
    return col_of(c).try_cast("double")


def parse_int(c: str | Column) -> Column:
    """Integer text to int; the sentinel and unparseable text give null."""
    return col_of(c).try_cast("int")


def year_prefix(c: str | Column) -> Column:
    """Reporting year from a period-end text: its first four characters."""
    return F.substring(col_of(c), 1, 4).try_cast("int")


def flag_present(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """1 when the field holds any text other than the sentinel, else 0."""
    return F.when(is_missing(c, sentinel), F.lit(0)).otherwise(F.lit(1))


def default_missing(c: str | Column, default: float = 0.0, sentinel: str = SENTINEL) -> Column:
    """Numeric value of a text field, with null and the sentinel set to ``default``."""
    return F.when(is_missing(c, sentinel), F.lit(default)).otherwise(parse_double(c))


def title_case(c: str | Column) -> Column:
    """Title case by letter runs.

    Every maximal run of letters (any script) starts with its upper-case form
    and continues in lower case; all other characters are kept in place and
    separate runs. A first letter whose upper-case form is longer than one
    character (such as 'ß') is kept as it is.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(_RUN_PATTERN), 1)

    def fix(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        upper_first = F.upper(first)
        head = F.when(F.length(upper_first) == 1, upper_first).otherwise(first)
        return F.when(run.rlike(r"^\p{L}"), F.concat(head, F.lower(F.substring(run, 2, 1 << 30)))).otherwise(run)

    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(F.array_join(F.transform(runs, fix), ""))
