"""Unit prices per order and product, from the order's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.policy import POLICY


def _product_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("product_id").isNotNull() & (F.col("product_id") != POLICY.shipping_product_id))


def sku_unit_prices(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Gross unit price per (order, SKU, product), shipping excluded, rounded to cents."""
    p = products.select(F.col("id").alias("p_id"), "default_code")
    summed = (_product_lines(lines).groupBy("order_name", "product_id")
              .agg(F.sum("product_qty").alias("product_qty"), F.sum("price_total").alias("price_total")))
    unit = F.round(F.try_divide(F.col("price_total"), F.when(F.col("product_qty") != 0, F.col("product_qty"))), 2)
    return (summed.join(p, summed.product_id == p.p_id, "left")
            .select("order_name", "default_code", "product_id",
                    F.col("product_qty").cast("decimal(28,4)").alias("product_qty"),
                    unit.cast("decimal(18,2)").alias("unit_price")))


def single_product_orders(lines: DataFrame) -> DataFrame:
    """Orders with exactly one distinct product besides shipping, and its unrounded unit price."""
    agg = (_product_lines(lines).groupBy("order_name")
           .agg(F.countDistinct("product_id").alias("n_products"), F.max("product_id").alias("product_id"),
                F.sum("product_qty").alias("product_qty"), F.sum("price_total").alias("price_total")))
    unit = F.when(F.col("product_qty") != 0,
                  F.col("price_total").cast("double") / F.col("product_qty").cast("double"))
    return (agg.filter(F.col("n_products") == 1)
            .select("order_name", "product_id", F.col("product_qty").cast("decimal(28,4)").alias("product_qty"),
                    unit.alias("unit_price")))


def first_line_price(lines: DataFrame) -> DataFrame:
    """The product's price_unit on its first line of the order (lowest sequence, then line id)."""
    first = F.min(F.struct("sequence", "id", "price_unit"))
    return (lines.filter(F.col("product_id").isNotNull())
            .groupBy("order_name", "product_id")
            .agg(first.alias("_f"))
            .select("order_name", "product_id", F.col("_f.price_unit").alias("line_price_unit")))
