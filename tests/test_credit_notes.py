"""Credit-note rules on a small hand-built ledger; names and amounts are made up for the test."""

import dataclasses
import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuadra.plans.credit_notes import CreditInputs, daily_run, refund_facts, refunded_lines, run_rule
from cuadra.sources.sinks import DocumentStore
from tests.builders import d, table, ts

PUBLIC = "PÚBLICO EN GENERAL"
T = ts("2024-03-01 10:00:00")


@pytest.fixture(scope="module")
def ledger(spark):
    orders = table(spark, "sale_orders", [
        {"id": 1, "name": "SO1", "state": "done", "amount_total": d(116), "invoice_ids": "[101]", "channel_order_id": "M1", "team_id": 7},
        {"id": 2, "name": "SO2", "state": "done", "amount_total": d(116), "invoice_ids": "[102]", "channel_order_id": "M2", "team_id": 7},
        {"id": 3, "name": "SO3", "state": "done", "amount_total": d(116), "invoice_ids": "[900]", "channel_order_id": "M3", "team_id": 8},
        {"id": 5, "name": "SO5", "state": "done", "amount_total": d(116), "invoice_ids": "[901]", "channel_order_id": "M5", "team_id": 8},
        {"id": 6, "name": "SO6", "state": "done", "amount_total": d(348), "invoice_ids": "[106]", "channel_order_id": "M6", "team_id": 7},
        {"id": 7, "name": "SO7", "state": "done", "amount_total": d(3480), "invoice_ids": "[107]", "channel_order_id": "M7", "team_id": 7},
    ])
    inv = dict(move_type="out_invoice", state="posted", journal_id=1, partner_id=50, team_id=7)
    moves = table(spark, "moves", [
        dict(inv, id=101, name="INV/1", invoice_origin="SO1", amount_total=d(116), amount_untaxed=d(100), l10n_mx_edi_cfdi_uuid="U-1"),
        dict(inv, id=102, name="INV/2", invoice_origin="SO2", amount_total=d(116), amount_untaxed=d(100), l10n_mx_edi_cfdi_uuid="U-2"),
        dict(inv, id=900, name="INV/900", invoice_origin="SO3, SO4", amount_total=d(1160), amount_untaxed=d(1000),
             invoice_partner_display_name=PUBLIC, l10n_mx_edi_cfdi_uuid="U-900"),
        dict(inv, id=901, name="INV/901", invoice_origin="SO5", amount_total=d(116), amount_untaxed=d(100),
             invoice_partner_display_name=PUBLIC, l10n_mx_edi_cfdi_uuid="U-901"),
        dict(inv, id=106, name="INV/6", invoice_origin="SO6", amount_total=d(348), amount_untaxed=d(300),
             invoice_partner_display_name="Cliente", l10n_mx_edi_cfdi_uuid="U-6"),
        dict(inv, id=107, name="INV/7", invoice_origin="SO7", amount_total=d(3480), amount_untaxed=d(3000),
             invoice_partner_display_name="Cliente", l10n_mx_edi_cfdi_uuid="U-7"),
    ])
    line = dict(display_type=None, discount=d(0), tax_id=[2], analytic_tag_ids=[], sequence=1, qty_delivered=d(1),
                qty_invoiced=d(0))
    lines = table(spark, "order_lines", [
        dict(line, id=31, order_id=3, order_name="SO3", name="[SKU3] x", product_id=30, product_qty=d(1),
             product_uom_qty=d(1), price_unit=d(100), price_subtotal=d(100), price_total=d(116)),
        dict(line, id=61, order_id=6, order_name="SO6", name="[SKU10] y", product_id=10, product_qty=d(3),
             product_uom_qty=d(3), price_unit=d(100), price_subtotal=d(300), price_total=d(348)),
        dict(line, id=71, order_id=7, order_name="SO7", name="[SKU11] z", product_id=11, product_qty=d(30),
             product_uom_qty=d(30), price_unit=d(100), price_subtotal=d(3000), price_total=d(3480)),
    ])
    products = table(spark, "products", [{"id": 10, "default_code": "SKU10"}, {"id": 11, "default_code": "SKU11"},
                                         {"id": 30, "default_code": "SKU3"}])
    pay = lambda oid, r, s=0: {"order_id": oid, "paid_amt": d(r), "refunded_amt": d(r), "shipping_amt": d(s),
                               "payment_date_last_modified": T}
    payments = table(spark, "payments", [pay("M1", "116.99"), pay("M2", 166, 50), pay("M3", 116), pay("M5", 116),
                                         pay("M6", 232), pay("M7", 174)])
    item = lambda oid, sku, price: {"order_id": oid, "pack_id": "None", "sku_id": sku, "sku_unit_price": d(price)}
    items = table(spark, "order_items", [item("M1", "S1", 116), item("M2", "S2", 116), item("M3", "SKU3", 116),
                                         item("M5", "S5", 116), item("M6", "SKU10", 116), item("M7", "SKU11", 116)])
    settlements = table(spark, "settlements", [])
    return CreditInputs(orders, moves, lines, products, payments, items, settlements)


def outcomes(ins, rule):
    return {r.order_name: r for r in run_rule(rule, ins).outcomes.collect()}


def test_full_individual_by_refund_or_net(ledger):
    got = outcomes(ledger, "credit_full_individual_payments")
    assert set(got) == {"SO1", "SO2", "SO5"}
    so1 = got["SO1"]
    assert (so1.outcome, so1.invoice_id, so1.ref, so1.l10n_mx_edi_origin) == ("created", 101, "Reversión de: INV/1", "03|U-1")
    assert (so1.note_date, so1.l10n_mx_edi_usage, so1.l10n_mx_edi_payment_method_id) == (dt.date(2025, 1, 15), "G02", 3)


def test_global_invoice_note_uses_order_lines(ledger):
    got = outcomes(ledger, "credit_full_global_payments")
    assert set(got) == {"SO3"}
    r = got["SO3"]
    assert (r.outcome, r.invoice_id, r.team_id, r.amount_untaxed, r.amount_total) == (
        "created", 900, 8, Decimal("100.00"), Decimal("116.00"))


def test_partial_refund_of_two_units(ledger):
    rows = run_rule("credit_partial_individual_payments", ledger).outcomes.collect()
    assert [(r.order_name, r.product_id, r.outcome, r.quantity, r.price_unit, r.note_total) for r in rows] == [
        ("SO6", 10, "created", Decimal("2.00"), Decimal("100.000000"), Decimal("232.00"))]


def test_daily_run_one_action_per_order(ledger):
    run = daily_run(ledger)
    got = {r.order_name: (r.rule, r.outcome) for r in run.outcomes.collect()}
    assert got == {"SO1": ("credit_full_individual_payments", "created"),
                   "SO2": ("credit_full_individual_payments", "created"),
                   "SO5": ("credit_full_individual_payments", "created"),
                   "SO3": ("credit_full_global_payments", "created"),
                   "SO6": ("credit_partial_individual_payments", "created")}
    assert run.notes.count() == 5


def test_store_write_is_idempotent(spark, ledger):
    run = daily_run(ledger)
    store = DocumentStore(spark, tempfile.mkdtemp(prefix="cuadra-store-") + "/docs")
    first = store.write(run.notes, run.note_lines).count()
    second = store.write(run.notes, run.note_lines).count()
    assert (first, second, store.headers().count()) == (5, 0, 5)
    assert store.headers().select("doc_key").distinct().count() == 5


def test_plans_have_no_python_udf_or_cartesian_product(ledger):
    for rule in ("credit_full_global_payments", "credit_partial_individual_payments"):
        plan = run_rule(rule, ledger).outcomes._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (rule, bad)


def test_notes_start_from_lines_of_refunded_orders_alone(ledger):
    other = ledger.lines.limit(1).withColumn("order_name", F.lit("unrefunded"))
    ins = dataclasses.replace(ledger, lines=ledger.lines.unionByName(other), _memo={})
    got = sorted(r.order_name for r in refunded_lines(ins).collect())
    assert got == sorted(r.order_name for r in ledger.lines.join(refund_facts(ins), "order_name", "left_semi").collect())
    assert got and "unrefunded" not in got
