"""Round trips of the sinks: correction snapshots, audit log and CSV report written and read back."""

import tempfile

from pyspark.sql import functions as F

from cuadra.plans import jobs
from cuadra.sources.ingest import ingest_payments, stored
from cuadra.sources.tables import Tables
from tests.builders import d, table, ts


def test_settlements_are_stored_by_month(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cuadra-ing-") + "/settlements"
    valid = jobs.ingest_settlements(spark, sf0001, out)
    months = {r.month for r in spark.read.parquet(f"{out}/valid").select(F.col("month").cast("string")).distinct().collect()}
    assert months and {m[:7] for m in months} == {str(r.fecha_date)[:7] for r in valid.select("fecha_date").collect()}
    assert spark.read.parquet(f"{out}/quarantine").count() + valid.count() == Tables(spark, sf0001).settlements.count()


def test_payments_are_stored_by_day_and_rejected_ones_with_a_reason(spark):
    day = ts("2024-03-05 23:30:00")
    rows = [dict(payment_id=1, order_id="A", paid_amt=d("10"), refunded_amt=d("0"), payment_date_last_modified=day),
            dict(payment_id=1, order_id="A", paid_amt=d("10"), refunded_amt=d("0"), payment_date_last_modified=day),
            dict(payment_id=2, order_id="", paid_amt=d("10"), refunded_amt=d("0"), payment_date_last_modified=day),
            dict(payment_id=3, order_id="B", paid_amt=d("-1"), refunded_amt=d("0"), payment_date_last_modified=day),
            dict(payment_id=4, order_id="C", paid_amt=d("1"), payment_date_last_modified=day),
            dict(payment_id=5, order_id="D", paid_amt=d("1"), refunded_amt=d("0"))]
    typed = ingest_payments(table(spark, "payments", rows))
    out = tempfile.mkdtemp(prefix="cuadra-ing-") + "/payments"
    valid = stored(typed, out, {"pay_day": F.col("pay_day")})
    assert valid.schema.simpleString() == typed.valid.schema.simpleString()
    assert [(str(r.payment_id), str(r.pay_day)) for r in valid.collect()] == [("1", "2024-03-05")] * 2
    rejected = {str(r.payment_id): r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {"2": "missing_order_id", "3": "bad_paid_amt", "4": "bad_refunded_amt", "5": "missing_date"}


def test_fiscal_file_ingest_reports_skipped_files(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cuadra-ing-") + "/files"
    files = jobs.ingest_fiscal_files(spark, sf0001, out)
    skipped = spark.read.option("header", "true").schema("path string, reason string").csv(f"{out}/skipped").count()
    repeated = spark.read.option("header", "true").schema("uuid string, n_files long").csv(f"{out}/repeated")
    extra = repeated.agg(F.coalesce(F.sum(F.col("n_files") - 1), F.lit(0))).first()[0]
    assert files.count() + skipped + extra == Tables(spark, sf0001).fiscal_files.count()
