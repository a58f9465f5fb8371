"""Stopped writes, global invoices of any size, and the billing audits, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from cuadra.functions.amounts import gross_line
from cuadra.plans import audits, invoicing
from cuadra.sources.sinks import DocumentStore
from tests.builders import d, table


def test_lines_of_a_stopped_write_do_not_count(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"))
    day = F.lit(dt.date(2025, 1, 15))
    lines = spark.createDataFrame([("k", 1)], "doc_key string, line int")
    # A write that stopped after its lines, before its commit.
    lines.withColumns({"run_date": day, "write_id": F.lit("stopped")}).write.partitionBy("write_id", "run_date").parquet(f"{store.path}/lines")
    assert store.lines() is None
    headers = spark.createDataFrame([("k",)], "doc_key string").withColumn("run_date", day)
    assert store.write(headers, lines).count() == 1
    assert store.write(headers, lines).count() == 0
    assert store.lines().count() == 1


def test_one_global_invoice_names_all_orders(spark):
    names = [f"SO{i:05}" for i in range(1500)]
    orders = table(spark, "sale_orders", [{"id": i, "name": n, "state": "done", "invoice_count": 0} for i, n in enumerate(names)])
    lines = table(spark, "order_lines", [{"id": 1, "order_name": names[0], "product_id": 7, "qty_delivered": d(2),
                                          "price_unit": d(10), "discount": d(0), "tax_id": [2]}])
    keys = orders.select(F.col("name").alias("so_name"))
    runs = [invoicing.invoice_global(keys, orders, lines, run_date=dt.date(2025, 1, day)).invoices.collect() for day in (15, 16)]
    assert [len(r) for r in runs] == [1, 1]
    assert runs[0][0].invoice_origin == ", ".join(names) and runs[0][0].n_orders == 1500
    assert runs[0][0].doc_key != runs[1][0].doc_key


def test_gross_line_rounds_once(spark):
    row = spark.range(1).select(gross_line(F.lit(d(1)), F.lit(d("0.004310"))).alias("x"),
                                gross_line(F.lit(d(3)), F.lit(d("10.5"))).alias("y")).first()
    assert (row.x, row.y) == (d("0.00"), d("36.54"))


def test_billing_gaps(spark):
    orders = table(spark, "sale_orders", [{"id": 1, "name": "A", "state": "done"}, {"id": 2, "name": "B", "state": "sale"}])
    line = {"order_id": 1, "order_name": "A", "product_id": 5, "price_unit": d(10), "discount": d(50)}
    lines = table(spark, "order_lines", [{**line, "id": 1, "qty_delivered": d(3)}, {**line, "id": 2, "qty_delivered": d(1)},
                                         {**line, "id": 3, "qty_delivered": d(1)}, {**line, "id": 4, "order_id": 2, "qty_delivered": d(9)}])
    moves = table(spark, "moves", [{"id": 1, "move_type": "out_invoice", "state": "posted"}, {"id": 2, "move_type": "out_refund", "state": "posted"}])
    billed = {"exclude_from_invoice_tab": False}
    move_lines = table(spark, "move_lines", [{**billed, "id": 1, "move_id": 1, "quantity": d(1), "sale_line_ids": [1, 1, 2]},
                                             {**billed, "id": 2, "move_id": 1, "quantity": d(2), "sale_line_ids": [3]},
                                             {**billed, "id": 3, "move_id": 2, "quantity": d(2), "sale_line_ids": [1]}])
    got = {r.line_id: (r.status, r.gap, r.amount) for r in audits.billing_gaps(orders, lines, moves, move_lines).collect()}
    assert got == {1: ("unbilled", d(2), d(10)), 3: ("overbilled", d(-1), d(-5))}


def test_refund_credit_balance(spark):
    orders = table(spark, "sale_orders", [{"id": i, "name": n, "channel_order_id": f"c{n}"} for i, n in enumerate("ABCDEF")])
    note = {"move_type": "out_refund", "state": "posted"}
    moves = table(spark, "moves", [{**note, "id": 1, "invoice_origin": "B", "amount_total": d(10)},
                                   {**note, "id": 2, "invoice_origin": "C", "amount_total": d(5)},
                                   {**note, "id": 3, "invoice_origin": "D", "amount_total": d(5)},
                                   {**note, "id": 4, "invoice_origin": "E", "amount_total": d(50), "state": "cancel"}])
    direct = spark.createDataFrame([("A", d(7)), ("B", d("10.5")), ("C", d(9))], "order_name string, refunded decimal(18,2)")
    settled = spark.createDataFrame([("cA", d(1)), ("cE", d(3))], "order_id string, refunded decimal(18,2)")
    got = {r.order_name: (r.status, r.refunded, r.n_notes) for r in audits.refund_credit_balance(orders, moves, direct, settled).collect()}
    assert got == {"A": ("uncredited", d(7), 0), "B": ("balanced", d("10.5"), 1), "C": ("under_credited", d(9), 1),
                   "D": ("unrefunded", None, 1), "E": ("uncredited", d(3), 0)}
