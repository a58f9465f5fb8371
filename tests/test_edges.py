"""Edge cases with hand-computed answers, on rows the tests build."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cuadra.functions.predicates import far, near
from cuadra.functions.text import first_int, int_list, parse_dmy
from cuadra.operators.links import flag_origin_membership, without_credit_note, without_live_refund
from cuadra.operators.ranks import grouped_rank
from cuadra.operators.refunds import marketplace_refunds, settlement_refunds
from cuadra.operators.units import explode_units, pair_units_with_docs
from cuadra.policy import DEFAULT_PERIOD
from cuadra.sources.worklists import split_worklist_batches
from tests.builders import d, table, ts


def test_tolerance_is_strict_on_both_sides(spark):
    df = spark.createDataFrame([(d("116.00"), d("116.99")), (d("116.00"), d("117.00")), (d("116.00"), d("118.50"))],
                               "i decimal(18,2), r decimal(18,2)")
    got = df.select(near(F.col("r"), F.col("i")).alias("n"), far(F.col("r"), F.col("i")).alias("f")).collect()
    assert [(r.n, r.f) for r in got] == [(True, False), (False, False), (False, True)]


def test_settlement_fees_and_unreadable_dates(spark):
    rows = [
        {"order_id": "A", "fecha": "05/03/2024", "total": d(-100), "tarifas_de_amazon": d(16)},
        {"order_id": "A", "fecha": "6/3/2024", "total": d(20), "tarifas_de_amazon": d(0)},
        {"order_id": "B", "fecha": "31/02/2024", "total": d(-50), "tarifas_de_amazon": d(0)},
        {"order_id": "B", "fecha": "2024-03-05", "total": d(-50), "tarifas_de_amazon": d(0)},
        {"order_id": "B", "fecha": "", "total": d(-50), "tarifas_de_amazon": d(0)},
        {"order_id": "B", "fecha": None, "total": d(-50), "tarifas_de_amazon": d(0)},
    ]
    out = settlement_refunds(table(spark, "settlements", rows), DEFAULT_PERIOD).collect()
    assert [(r.order_id, r.refunded, r.refund_date) for r in out] == [("A", Decimal("116.00"), dt.date(2024, 3, 5))]


def test_day_month_year_parsing(spark):
    df = spark.createDataFrame([("4/1/2024",), ("04/01/2024",), ("31/02/2024",), ("2024-01-04",), ("04/01/24",)], "s string")
    got = [r.v for r in df.select(parse_dmy("s").alias("v")).collect()]
    assert got == [dt.date(2024, 1, 4), dt.date(2024, 1, 4), None, None, None]


def test_id_text(spark):
    df = spark.createDataFrame([("[12]",), ("[12, 34]",), ("[]",), (None,)], "s string")
    got = df.select(first_int("s").alias("f"), int_list("s").alias("l")).collect()
    assert [(r.f, r.l) for r in got] == [(12, [12]), (12, [12, 34]), (None, []), (None, None)]


def test_origin_membership_is_exact(spark):
    moves = table(spark, "moves", [{"id": 1, "invoice_origin": "SO12, SO13"}, {"id": 2, "invoice_origin": "SO1, SO12"},
                                   {"id": 3, "invoice_origin": None}])
    pairs = spark.createDataFrame([("SO1", 1), ("SO1", 2), ("SO1", 3)], "order_name string, move_id bigint")
    got = {(r.order_name, r.move_id): r.in_origin for r in flag_origin_membership(pairs, moves).collect()}
    assert got == {("SO1", 1): False, ("SO1", 2): True, ("SO1", 3): False}


def test_cancelled_credit_note_blocks_but_not_live_refund_guard(spark):
    orders = spark.createDataFrame([("SO1",), ("SO2",)], "name string")
    moves = table(spark, "moves", [
        {"id": 1, "name": "RINV/2024/001", "move_type": "out_refund", "state": "cancel", "invoice_origin": "SO1"}])
    assert [r.name for r in without_credit_note(orders, moves, "name").collect()] == ["SO2"]
    assert sorted(r.name for r in without_live_refund(orders, moves, True).collect()) == ["SO1", "SO2"]
    assert [r.name for r in without_live_refund(orders, moves, False).collect()] == ["SO2"]


def test_pack_refund_and_order_level_wins(spark):
    orders = table(spark, "sale_orders", [
        {"id": 1, "name": "SO1", "channel_order_id": "M1", "yuju_pack_id": "P1"},
        {"id": 2, "name": "SO2", "channel_order_id": "M9", "yuju_pack_id": "P1"},
        {"id": 3, "name": "SO3", "channel_order_id": "M3", "yuju_pack_id": None}])
    t = ts("2024-03-01 10:00:00")
    payments = table(spark, "payments", [
        {"order_id": "M1", "paid_amt": d(58), "refunded_amt": d(58), "shipping_amt": d(0), "payment_date_last_modified": t},
        {"order_id": "M2", "paid_amt": d(58), "refunded_amt": d(58), "shipping_amt": d(0), "payment_date_last_modified": t},
        {"order_id": "M3", "paid_amt": d(166), "refunded_amt": d(166), "shipping_amt": d(50), "payment_date_last_modified": t}])
    items = table(spark, "order_items", [
        {"order_id": "M1", "pack_id": "P1"}, {"order_id": "M2", "pack_id": "P1"}, {"order_id": "M3", "pack_id": "None"}])
    got = {r.order_name: (r.level, r.refunded, r.net) for r in
           marketplace_refunds(orders, payments, items, DEFAULT_PERIOD).collect()}
    assert got == {"SO1": ("pack", Decimal("116.00"), Decimal("116.00")),
                   "SO2": ("pack", Decimal("116.00"), Decimal("116.00")),
                   "SO3": ("order", Decimal("166.00"), Decimal("116.00"))}


def test_units_rounding_half_even_with_fallback(spark):
    rows = [(1, 2.5, 9), (2, 3.5, 9), (3, 0.4, 2), (4, 0, 0), (5, -1, 2)]
    lines = table(spark, "order_lines", [
        {"id": i, "order_name": "SO1", "sequence": i, "product_id": 10, "qty_delivered": d(a), "product_uom_qty": d(b)}
        for i, a, b in rows])
    counts = {}
    for r in explode_units(lines).collect():
        counts[r.line_id] = counts.get(r.line_id, 0) + 1
    assert [counts.get(i, 0) for i in range(1, 6)] == [2, 4, 2, 0, 0]


def test_pairing_leaves_surplus_units_without_doc(spark):
    lines = table(spark, "order_lines", [
        {"id": 7, "order_name": "SO1", "sequence": 1, "product_id": 10, "qty_delivered": d(3), "product_uom_qty": d(3)}])
    docs = spark.createDataFrame([("U2", "SO1", ts("2024-01-02 00:00:00")), ("U1", "SO1", ts("2024-01-01 00:00:00"))],
                                 "uuid string, order_name string, fecha timestamp_ntz")
    got = sorted((r.k, r.uuid) for r in pair_units_with_docs(explode_units(lines), docs).collect())
    assert got == [(1, "U1"), (2, "U2"), (3, None)]


def test_batches_of_a_thousand(spark):
    rows = [{"sheet": "post_invoices", "row_num": i, "record_id": 5000 + i} for i in range(2001)]
    out = split_worklist_batches(table(spark, "worklists", rows), 1000)
    sizes = sorted({(r.batch_no, r.batch_size) for r in out.collect()})
    assert sizes == [(1, 1000), (2, 1000), (3, 1)]


def test_grouped_rank_matches_row_number_with_a_hot_group(spark):
    from pyspark.sql import Window
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 7}", i % 5, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    ours = {(r.g, r.b): r.rank for r in grouped_rank(df, ["g"], ["a", "b"], "rank", num_partitions=6).collect()}
    w = Window.partitionBy("g").orderBy("a", "b")
    ref = {(r.g, r.b): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert ours == ref
