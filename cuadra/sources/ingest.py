"""Typing and validation of raw marketplace and ERP rows before any reconciliation.

Each function returns the valid rows and, where rows can be rejected, the
quarantined rows with a reason; `stored` writes both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import first_int, id_text_ok, int_list, parse_dmy, strip_ws
from cuadra.operators.fiscal import fiscal_files_by_uuid


@dataclass
class Ingested:
    valid: DataFrame
    quarantine: DataFrame | None = None


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def ingest_settlements(settlements: DataFrame) -> Ingested:
    """Valid rows have an order id and a real day/month/year date; refund = -(total - fees)."""
    day = parse_dmy("fecha")
    typed = settlements.withColumn("fecha_date", day)
    reason = (F.when(_blank("order_id"), "missing_order_id")
              .when(F.col("fecha_date").isNull(), "bad_date"))
    typed = typed.withColumn("reason", reason)
    valid = typed.filter(F.col("reason").isNull()).select(
        "order_id", "fecha_date", "tipo", "total", "tarifas_de_amazon",
        (-(F.col("total") - F.col("tarifas_de_amazon"))).cast("decimal(19,2)").alias("refund"))
    quarantine = typed.filter(F.col("reason").isNotNull()).drop("fecha_date")
    return Ingested(valid, quarantine)


def ingest_payments(payments: DataFrame) -> Ingested:
    """Valid rows can be summed: order id, non-negative paid and refunded amounts, a refund time."""
    reason = (F.when(_blank("order_id"), "missing_order_id")
              .when(F.col("paid_amt").isNull() | (F.col("paid_amt") < 0), "bad_paid_amt")
              .when(F.col("refunded_amt").isNull() | (F.col("refunded_amt") < 0), "bad_refunded_amt")
              .when(F.col("payment_date_last_modified").isNull(), "missing_date"))
    typed = payments.withColumn("reason", reason)
    valid = (typed.filter(F.col("reason").isNull()).drop("reason")
             .withColumn("pay_day", F.to_date("payment_date_last_modified")))
    return Ingested(valid, typed.filter(F.col("reason").isNotNull()))


def ingest_order_items(items: DataFrame) -> Ingested:
    """Adds in_pack and a normalized SKU (trimmed, upper-cased) beside the raw one."""
    in_pack = F.when(F.col("pack_id").isNotNull(), F.col("pack_id") != "None")
    out = items.select("order_id", "pack_id", "sku_id", in_pack.alias("in_pack"),
                       F.upper(strip_ws("sku_id")).alias("sku_norm"),
                       (F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).alias("valid"))
    return Ingested(out, out.filter(~F.col("valid")))


def ingest_sale_orders(orders: DataFrame) -> Ingested:
    """Parses the invoice id text into a list and flags unreadable text or a count out of step."""
    ids = int_list("invoice_ids")
    out = orders.select(
        "name", ids.alias("invoice_id_list"), first_int("invoice_ids").alias("first_invoice_id"),
        id_text_ok("invoice_ids").alias("ids_ok"),
        (F.coalesce(F.size(ids), F.lit(0)) == F.col("invoice_count")).alias("count_ok"))
    return Ingested(out, out.filter(~F.col("ids_ok")))


def ingest_fiscal_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(one row per UUID, skipped files, repeated UUIDs) from a folder listing."""
    return fiscal_files_by_uuid(files)


def stored(ing: Ingested, path: str, folders: dict[str, Column] | None = None) -> DataFrame:
    """Writes the rows to `path`/valid and `path`/quarantine, both new, and returns the valid ones read back.

    `folders` names the column, and its value, that parts the valid rows into folders.
    """
    path = path.rstrip("/")
    # Rows of one folder meet in few tasks, so it gets few files; large folders are split again.
    rows = ing.valid.withColumns(folders).hint("rebalance", *folders) if folders else ing.valid
    rows.write.partitionBy(*(folders or {})).parquet(f"{path}/valid")
    ing.quarantine.write.parquet(f"{path}/quarantine")
    return ing.valid.sparkSession.read.schema(rows.schema).parquet(f"{path}/valid").select(ing.valid.columns)
