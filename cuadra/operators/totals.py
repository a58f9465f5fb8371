"""Document totals from lines: per-line rounding, VAT on lines that carry a tax."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.amounts import line_tax, line_untaxed
from cuadra.functions.predicates import has_tax

SUM = "decimal(28,2)"


def document_totals(move_lines: DataFrame) -> DataFrame:
    """One row per move with invoice lines: amount_untaxed, amount_tax, amount_total."""
    lines = move_lines.filter(~F.col("exclude_from_invoice_tab"))
    untaxed = line_untaxed(F.col("quantity"), F.col("price_unit"), F.col("discount"))
    per_line = lines.select("move_id", untaxed.alias("u"), line_tax(untaxed, has_tax("tax_ids")).alias("t"))
    return (per_line.groupBy("move_id")
            .agg(F.sum("u").cast(SUM).alias("amount_untaxed"), F.sum("t").cast(SUM).alias("amount_tax"))
            .withColumn("amount_total", (F.col("amount_untaxed") + F.col("amount_tax")).cast(SUM)))
