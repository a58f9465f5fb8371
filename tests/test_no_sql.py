"""Jobs without reference SQL, checked against brute-force recomputation in plain Python."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cuadra.plans import jobs
from cuadra.sources.tables import Tables

CENT = Decimal("0.01")


def test_invoice_per_sku_brute_force(spark, sf0001):
    t = Tables(spark, sf0001)
    orders = {r.name: (r.state, r.invoice_count) for r in t.sale_orders.select("name", "state", "invoice_count").collect()}
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for r in t.order_lines.filter(F.col("product_id").isNotNull()).collect():
        if r.order_name not in orders:
            continue
        u = (r.product_qty * r.price_unit * (100 - r.discount) / 100).quantize(CENT, ROUND_HALF_UP)
        tax = (u * Decimal("0.16")).quantize(CENT, ROUND_HALF_UP) if r.tax_id else Decimal(0)
        acc = want[(r.order_name, r.product_id)]
        acc[0] += 1
        acc[1] += r.product_qty
        acc[2] += u
        acc[3] += tax
    got = {(r.order_name, r.product_id): r for r in jobs.invoice_per_sku(spark, sf0001).collect()}
    assert set(got) == set(want)
    for key, (n, qty, u, tax) in want.items():
        row = got[key]
        state, count = orders[key[0]]
        outcome = "wrong_state" if state != "done" else "already_invoiced" if count >= 1 else "invoiced"
        assert (row.outcome, row.n_lines, row.quantity) == (outcome, n, qty)
        if outcome == "invoiced":
            assert (row.amount_untaxed, row.amount_total) == (u, u + tax)
        else:
            assert row.amount_untaxed is None and row.amount_total is None


def test_document_messages_name_invoice_order_and_uuid(spark, sf0001):
    msgs = jobs.document_messages(spark, sf0001).collect()
    created = jobs.credit_full_individual_payments(spark, sf0001).filter(F.col("outcome") == "created")
    assert len(msgs) == created.count()
    for m in msgs:
        assert m.invoice_name in m.body and m.order_name in m.body and (m.uuid or "") in m.body
