"""References to other records as accounting exports write them: `[id, "label"]`, or `false` where there is none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_refs(df: DataFrame, *columns: str) -> DataFrame:
    """Replaces each named text column by `<column>_id` (long) and `<column>_label` (string), in its place.

    Both are NULL for a missing reference (`false`, `[]` or NULL) and for text that isn't JSON.
    Existing columns with the new names are refused, as they would become ambiguous.
    """
    new = {c: (f"{c}_id", f"{c}_label") for c in columns}
    clash = {name for pair in new.values() for name in pair} & set(df.columns)
    if clash:
        raise ValueError(f"columns exist already: {sorted(clash)}")

    def parts(c: str) -> list:
        if c not in new:
            return [F.col(f"`{c}`")]
        pair = F.try_parse_json(F.col(f"`{c}`"))
        return [F.try_variant_get(pair, "$[0]", "bigint").alias(new[c][0]), F.try_variant_get(pair, "$[1]", "string").alias(new[c][1])]

    return df.select(*[part for c in df.columns for part in parts(c)])
