"""Units to invoice: one row per delivered unit, paired with the order's k-th fiscal document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.ranks import grouped_rank


def unit_count(lines: DataFrame) -> DataFrame:
    """n per line: delivered rounded half even, or ordered if that rounds to 0."""
    delivered = F.bround("qty_delivered", 0)
    ordered = F.bround("product_uom_qty", 0)
    n = F.when(delivered == 0, ordered).otherwise(delivered).cast("bigint")
    return lines.filter(F.col("product_id").isNotNull()).withColumn("n_units", n)


def explode_units(lines: DataFrame) -> DataFrame:
    """One row per (line_id, unit_no); lines with n <= 0 give no rows (filtered before the explode)."""
    counted = unit_count(lines).filter(F.col("n_units") > 0)
    return counted.select(F.col("id").alias("line_id"),
                          F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_units"))).alias("unit_no"),
                          "order_name", "product_id", "sequence", "price_unit", "discount", "tax_id") \
        .withColumn("unit_no", F.col("unit_no").cast("int"))


def pair_units_with_docs(units: DataFrame, matches: DataFrame, billed: DataFrame | None = None) -> DataFrame:
    """The order's k-th unit (by sequence, line id, unit) gets its k-th doc (by fecha, uuid).

    With billed units (line_id, unit_no), only the others are paired; they keep their number k.
    """
    u = units.join(matches.select("order_name").distinct(), "order_name", "left_semi")
    u = grouped_rank(u, ["order_name"], ["sequence", "line_id", "unit_no"], "k")
    d = grouped_rank(matches.select("order_name", "uuid", "fecha"), ["order_name"], ["fecha", "uuid"], "k")
    if billed is None:
        return u.join(d, ["order_name", "k"], "left").withColumn("k", F.col("k").cast("int"))
    u = grouped_rank(u.join(billed, ["line_id", "unit_no"], "left_anti"), ["order_name"], ["k"], "_place")
    return (u.join(d.withColumnRenamed("k", "_place"), ["order_name", "_place"], "left").drop("_place")
            .withColumn("k", F.col("k").cast("int")))


def per_order_outcome(units: DataFrame) -> DataFrame:
    """One outcome per order of unit rows: 'invoiced' if any unit is, else the order's other outcome."""
    return (units.groupBy("order_name").agg(F.min(F.struct(F.col("outcome") != "invoiced", "outcome")).alias("_o"))
            .select("order_name", "_o.outcome"))
