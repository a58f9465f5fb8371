"""A night's billing on made-up rows: late documents, complete invoices, ids and links, and routes of fiscal documents."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuadra.operators.fiscal import trace_fiscal_docs
from cuadra.operators.ranks import numbered
from cuadra.plans import billing, invoicing
from cuadra.policy import RUN_DATE
from cuadra.sources.sinks import DocumentStore
from cuadra.sources.tables import Tables
from tests.builders import d, table, ts


def order(i, name, channel="Walmart", **more):
    return {"id": i, "name": name, "state": "done", "invoice_count": 0, "channel": channel, "team_name": channel,
            "channel_order_reference": f"F{i}", "payment_term_id": 9, **more}


def doc(uuid, folio, day):
    return {"uuid": uuid, "folio": folio, "fecha": ts(f"2024-01-{day:02} 00:00:00")}


@pytest.fixture
def inputs(spark):
    lines = [{"id": i, "order_id": i, "order_name": n, "sequence": 1, "product_id": 5, "product_qty": d(2), "product_uom_qty": d(2),
              "qty_delivered": d(2), "price_unit": d(100), "discount": d(10), "tax_id": [2, 3], "name": "Thing"}
             for i, n in ((1, "A"), (2, "B"), (3, "C"))]
    file = {"modification_time": ts("2024-01-01 00:00:00"), "length": 3, "content": b"xml"}
    return Tables(spark, "unused", {
        "sale_orders": table(spark, "sale_orders", [order(1, "A"), order(2, "B", "Linio"), order(3, "C", "Shop", invoice_ids="[7]")]),
        "order_lines": table(spark, "order_lines", lines),
        "fiscal_docs": table(spark, "fiscal_docs", [doc("u-late", "F1", 9), doc("u-b", "F2", 3)]),
        "fiscal_files": table(spark, "fiscal_files", [{**file, "path": "x/U-B.xml"}]),
        "moves": table(spark, "moves", [{"id": 40}]),
        "worklists": table(spark, "worklists", [{"sheet": "global_invoice", "row_num": i, "so_name": n} for i, n in enumerate("ABC")]),
    })


def test_a_run_stores_complete_invoices_once(spark, inputs, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        billing.daily_invoices(inputs, store, RUN_DATE, billing.last_id(inputs.moves, store))
    got = {r.kind: r[1:] for r in billing.stored_invoices(store).collect()}
    assert store.headers().count() == 3
    assert got == {"unit": ("A", 1, "draft", "U-LATE", dt.date(2024, 1, 9), 1, None, None, d("104.40")),
                   "order": ("B", None, "posted", "U-B", dt.date(2024, 1, 3), 9, "U-B.xml", "sent", d("208.80")),
                   "global": (None, None, "draft", None, None, None, None, None, d("208.80"))}
    assert sorted(r.id for r in store.headers().collect()) == [41, 42, 43]
    assert [(r.name, bytes(r.content)) for r in store.part("attachments").collect()] == [("U-B.xml", b"xml")]
    assert [r.body for r in store.part("messages").collect()] == ["Global invoice of the orders C"]
    assert sorted((r.order_name, int(r.quantity), r.tax_ids) for r in store.lines().collect()) == [
        ("A", 1, [2]), ("B", 2, [2]), ("C", 2, [2])]

    links = store.part("orders").select("order_name", "document_id", "kind")
    linked = billing.write_links(inputs.sale_orders, links, str(tmp_path / "links"))
    assert sorted((r.order_name, r.new_invoices, r.old_count, r.invoice_count) for r in linked.collect()) == [
        ("A", 1, 0, 1), ("B", 1, 0, 1), ("C", 1, 1, 2)]
    again = spark.read.parquet(str(tmp_path / "links" / "sale_orders" / "*")).select(inputs.sale_orders.columns)
    assert billing.write_links(again, links, str(tmp_path / "again")).count() == 0


def test_an_earlier_document_that_arrives_late_is_used_once(spark, inputs, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"))
    docs = inputs.fiscal_docs
    for arrived in (docs, docs.unionByName(table(spark, "fiscal_docs", [doc("u-early", "F1", 1)]))):
        run = invoicing.invoice_per_unit(inputs.sale_orders, inputs.order_lines, arrived, billed=store.headers())
        billing.store_invoices(store, run.invoices, run.invoice_lines, inputs, RUN_DATE)
    assert sorted((r.unit_no, r.uuid) for r in store.headers().collect()) == [(1, "U-LATE"), (2, "U-EARLY")]


def test_routes_of_fiscal_documents(spark):
    orders = table(spark, "sale_orders", [order(1, "A"), order(2, "B"), order(3, "C")])
    xref = table(spark, "order_xref", [{"marketplace_order_id": "m2", "order_name": "B"}, {"marketplace_order_id": "m2", "serie": "s2"},
                                       {"marketplace_order_id": "m9", "order_name": "gone"}, {"marketplace_order_id": "F1", "order_name": "C"}])
    docs = table(spark, "fiscal_docs", [doc("a", "F1", 1), doc(" A ", "m2", 1), doc("b", "m2", 2), doc("c", "s2", 3), doc("e", "m9", 4),
                                        doc("f", None, 5), doc(" ", "F1", 6), doc(None, "F1", 7)])
    got = {r.uuid: (r.route, r.order_name) for r in trace_fiscal_docs(docs, orders, xref).collect()}
    assert got == {"A": ("folio", "A"), "B": ("xref", "B"), "C": ("bridge", "B"), "E": ("none", None), "F": ("none", None)}
    assert trace_fiscal_docs(docs.unionByName(docs), orders, xref.unionByName(xref)).filter(F.col("route") != "none").count() == 3


def test_a_first_run_returns_what_became_of_every_unit(spark, inputs, tmp_path):
    store = DocumentStore(spark, str(tmp_path / "store"))
    units = billing.daily_invoices(inputs, store, RUN_DATE, 40)
    alone = invoicing.invoice_per_unit(inputs.sale_orders, inputs.order_lines, inputs.fiscal_docs).outcomes
    assert units.count() == 2 and set(units.collect()) == set(alone.collect())
    assert billing.daily_invoices(inputs, store, RUN_DATE, 40) is None  # stored invoices had a say


def test_stored_invoices_are_numbered_where_they_are(spark, inputs, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        run = invoicing.invoice_per_unit(inputs.sale_orders, inputs.order_lines, inputs.fiscal_docs)
        new = billing.store_invoices(DocumentStore(spark, str(tmp_path / "store")), run.invoices, run.invoice_lines, inputs, RUN_DATE)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan
        assert [r.id for r in new.collect()] == [41]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_an_order_of_another_channel_with_the_same_name_adds_no_invoice(spark, inputs, tmp_path):
    orders = inputs.sale_orders.unionByName(table(spark, "sale_orders", [order(9, "A", "Shop")]))
    run = invoicing.invoice_per_unit(orders, inputs.order_lines, inputs.fiscal_docs, guard_invoiced=False)
    store = DocumentStore(spark, str(tmp_path / "store"))
    billing.store_invoices(store, run.invoices, billing.lines_of_units(inputs), inputs, RUN_DATE)
    assert [(r.order_name, r.order_id) for r in store.headers().collect()] == [("A", 1)]
    assert [(r.order_name, r.document_id, r.sale_line_ids) for r in store.lines().collect()] == [("A", 41, [1])]


def test_numbers_are_dense_over_uneven_partitions(spark):
    rows = spark.range(0, 100, 1, 7).filter("id < 20 or id > 55")
    assert sorted(r.n for r in numbered(rows, "n", above=5).collect()) == list(range(6, 70))
