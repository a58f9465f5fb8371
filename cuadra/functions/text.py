"""Text keys: id lists stored as text, fiscal UUIDs, day/month/year dates, origin lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.policy import POLICY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_int(c: Column | str) -> Column:
    """First integer in a text such as '[12, 34]'; NULL for '[]', NULL or no digits."""
    digits = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def int_list(c: Column | str) -> Column:
    """Every integer of the text in order; NULL stays NULL, '[]' gives []."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1), lambda x: x.try_cast("bigint"))


def id_text_ok(c: Column | str) -> Column:
    """NULL, '[]' or a bracketed comma-separated list of integers."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\[\s*(\d+(\s*,\s*\d+)*)?\s*\]$")


def strip_ws(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_uuid(c: Column | str) -> Column:
    """Fiscal UUIDs compare trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def parse_dmy(c: Column | str) -> Column:
    """day/month/year text, leading zeros optional, a real calendar date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(c, "d/M/yyyy"))


def origin_items(c: Column | str) -> Column:
    """Order names of an invoice origin, split on ', '."""
    return F.split(_col(c), POLICY.origin_separator, -1)


def name_has_marker(c: Column | str, marker: str = POLICY.credit_note_marker) -> Column:
    """Case-insensitive test for a marker inside a document name."""
    return F.upper(_col(c)).contains(marker.upper())


def doc_key(*parts: Column) -> Column:
    """Deterministic document identity from kind, order, source and unit."""
    return F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
