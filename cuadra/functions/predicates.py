"""Filters and comparisons: periods, amount tolerances, scopes, whole-unit refunds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.policy import POLICY, Period


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_period(c: Column | str, period: Period) -> Column:
    """Inclusive whole days; compares the raw column so Parquet can skip row groups."""
    start = dt.datetime.combine(period.start, dt.time())
    end = dt.datetime.combine(period.end_exclusive, dt.time())
    c = _col(c)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


def near(a: Column, b: Column, tol=POLICY.tolerance) -> Column:
    """|a - b| < tol."""
    return F.abs(a - b) < F.lit(tol)


def far(a: Column, b: Column, tol=POLICY.tolerance) -> Column:
    """|a - b| > tol; a gap of exactly tol is neither near nor far."""
    return F.abs(a - b) > F.lit(tol)


def gap_class(gap: Column, tol=POLICY.tolerance) -> Column:
    g = F.abs(gap)
    return (F.when(g < F.lit(tol), "near")
             .when(g > F.lit(tol), "far")
             .when(g == F.lit(tol), "edge"))


def contains_word(c: Column | str, word: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(_col(c)).contains(word.lower())


def billable_state(c: Column | str = "state") -> Column:
    return ~_col(c).isin(*POLICY.unbillable_states)


def channel_scope(word: str) -> Column:
    """Orders whose channel and sales team both name the marketplace, in a billable state."""
    return contains_word("channel", word) & contains_word("team_name", word) & billable_state("state")


def whole_units(q: Column, max_units: int = POLICY.max_refund_units) -> Column:
    """The quantity is an integer from 1 to max_units (NULL stays NULL)."""
    return (q == F.floor(q)) & q.between(1, max_units)


def has_tax(c: Column | str) -> Column:
    return F.coalesce(F.size(_col(c)) > 0, F.lit(False))
