"""Landed JSON pages: which fetches to use, and their records as raw rows.

A page of a yearly dataset may be fetched several times (retries, re-fetches
after a restart). A fetch is usable when its HTTP status is 200 and its body
is a JSON array of objects; of the usable fetches of a page the latest one
(ties: the larger ``page_id``) is read, every other fetch is quarantined with
its reason. A body is parsed whole, one page at a time, whatever its size; text
after the array makes it invalid, and of a repeated key the last value counts.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.config import RAW_FIELDS

PAGE_KEY = ("dataset_year", "page_no")

# Numbers with a longer exponent keep it: written out they would fill the memory.
MAX_EXPONENT = 10_000


class JsonNumber(str):
    """A number as the page spells it."""


def number_text(spelled: str) -> str:
    """All digits of a JSON number, without exponent or trailing '.0'."""
    if "e" in spelled.lower():
        value = Decimal(spelled)
        if abs(value.adjusted()) > MAX_EXPONENT:
            return spelled
        spelled = format(value, "f")
    return re.sub(r"\.0+$", "", spelled)


def _field_text(value: object) -> str | None:
    if value is None:
        return None
    if isinstance(value, JsonNumber):
        return number_text(value)
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-8", "replace").decode("utf-8")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse_body(body: str | None) -> list[tuple[str | None, ...]] | None:
    """The raw fields of each record of a page, or null if it is no valid page."""
    try:
        found = json.loads(body or "", parse_float=JsonNumber, parse_int=JsonNumber, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, list) or not all(isinstance(record, dict) for record in found):
        return None
    return [tuple(_field_text(record.get(name)) for name in RAW_FIELDS) for record in found]


_PARSED = "array<struct<" + ",".join(f"{name}:string" for name in RAW_FIELDS) + ">>"


def with_fetch_status(pages: DataFrame) -> DataFrame:
    """Add ``elements`` (array of records or null), ``usable`` and ``bad_reason``."""
    elements = F.udf(parse_body, _PARSED)("body")
    ok_status = F.col("http_status") == F.lit(200)
    pages = pages.withColumn("elements", F.when(ok_status, elements))
    usable = ok_status & F.col("elements").isNotNull()
    reason = F.when(~ok_status | F.col("http_status").isNull(), F.lit("http_error")).when(~usable, F.lit("bad_json"))
    return pages.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "bad_reason", reason
    )


def rank_fetches(pages_with_status: DataFrame) -> DataFrame:
    """Mark the fetch that is read for each page (``is_read``) and whether the
    page has any usable fetch (``page_recovered``).

    The window is keyed by page, which holds only that page's few fetches, so
    no key can grow hot.
    """
    w = Window.partitionBy(*PAGE_KEY)
    order = w.orderBy(F.col("usable").desc(), F.col("fetched_at").desc(), F.col("page_id").desc())
    return pages_with_status.withColumn("_pos", F.row_number().over(order)).withColumn(
        "page_recovered", F.max("usable").over(w)
    ).withColumn("is_read", F.col("usable") & (F.col("_pos") == 1)).drop("_pos")


def quarantine(ranked: DataFrame) -> DataFrame:
    """Fetches that are not read, with the reason: http_error, bad_json or superseded."""
    reason = F.coalesce(F.col("bad_reason"), F.lit("superseded"))
    return ranked.where(~F.col("is_read")).select(
        "page_id", "dataset_year", "page_no", "http_status", reason.alias("reason"), "page_recovered"
    )


def records(ranked: DataFrame) -> DataFrame:
    """One row per element of every read fetch, with the 21 raw fields as text.

    ``record_no`` is the element's position in its array; unknown keys are
    ignored and repeated properties kept.
    """
    read = ranked.where(F.col("is_read")).select(*PAGE_KEY, "page_id", "fetched_at", F.posexplode("elements").alias("record_no", "_e"))
    return read.select(
        F.col("dataset_year"), F.col("page_no"), F.col("record_no").cast("int"), "page_id", "fetched_at", "_e.*"
    )


def parse_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of a landed pages table."""
    ranked = rank_fetches(with_fetch_status(pages))
    return records(ranked), quarantine(ranked)
