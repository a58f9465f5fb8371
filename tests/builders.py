"""Small input tables built inside tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cuadra.sources.schemas import schema_of


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with the declared schema of `name`; columns a row omits are NULL."""
    schema = schema_of(name)
    fields = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schema)


def d(x) -> Decimal:
    return Decimal(str(x))


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
