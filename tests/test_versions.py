"""Keyed merges, versions of several tables, stores with two writers, and logs of repeated runs, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cuadra.plans import billing
from cuadra.policy import RUN_DATE
from cuadra.sources.commits import CommitLog
from cuadra.sources.sinks import AuditLog, DocumentStore
from cuadra.sources.tables import Tables
from tests.builders import d, table

DATE = dt.date(2024, 6, 28)


def test_two_writers_store_each_document_once_under_its_own_id(spark, tmp_path, monkeypatch):
    path, day = str(tmp_path / "store"), F.lit(RUN_DATE)
    lines = spark.createDataFrame([(k, k) for k in "abc"], "doc_key string, line string")

    def write(keys):
        return DocumentStore(spark, path).write(spark.createDataFrame([(k,) for k in keys], "doc_key string").withColumn("run_date", day), lines, ids_above=10)

    commit, interrupted = CommitLog.commit, []

    def late(log, number, state):
        if not interrupted:  # while the first writer is about to commit, a second one stores its documents
            interrupted.append(True)
            write("bc")
        return commit(log, number, state)

    monkeypatch.setattr(CommitLog, "commit", late)
    assert [r.doc_key for r in write("ab").collect()] == ["a"]
    stored = DocumentStore(spark, path)
    assert sorted((r.doc_key, r.id) for r in stored.headers().collect()) == [("a", 13), ("b", 11), ("c", 12)]
    assert sorted((r.line, r.document_id) for r in stored.lines().collect()) == [("a", 13), ("b", 11), ("c", 12)]


def test_a_repeated_run_logs_once(spark, tmp_path):
    log = AuditLog(spark, str(tmp_path))
    assert log.append(spark.range(3), "monday") and not log.append(spark.range(9), "monday") and log.append(spark.range(2), "tuesday")
    assert (log.rows("monday").count(), log.rows("tuesday").count()) == (3, 2)


def listed(sheet, *records):
    return [{"sheet": sheet, "row_num": i, "so_name" if isinstance(r, str) else "record_id": r} for i, r in enumerate(records)]


@pytest.fixture
def inputs(spark):
    move = {"state": "draft", "invoice_date": dt.date(2024, 1, 1), "invoice_payment_term_id": 5, "edi_state": "to_send"}
    line = {"order_id": 1, "order_name": "A", "product_uom_qty": d(2)}
    return Tables(spark, "unused", {
        "sale_orders": table(spark, "sale_orders", [{"id": 1, "name": "A", "state": "done"}]),
        "order_lines": table(spark, "order_lines", [{**line, "id": 1, "qty_delivered": d(0)}, {**line, "id": 2, "qty_delivered": d(2)},
                                                    {**line, "id": 3, "order_name": "B", "qty_delivered": d(0)}]),
        "moves": table(spark, "moves", [{**move, "id": i} for i in (10, 11, 12)] + [{**move, "id": 13, "state": "posted", "invoice_payment_term_id": 1}]),
        "move_lines": table(spark, "move_lines", [{"id": 5, "move_id": 11, "date": dt.date(2024, 1, 1)}, {"id": 6, "move_id": 10}]),
        "edi_docs": table(spark, "edi_docs", [{"id": 1, "move_id": 12, "edi_format_name": "CFDI (3.3)", "state": "to_send"}]),
        "attachments": table(spark, "attachments", [{"id": 7, "res_model": "account.move", "res_id": 12}]),
        "worklists": table(spark, "worklists", listed("sync_delivered", "A", "gone") + listed("redate_drafts", 10, 99) + listed("post_invoices", 10)
                           + listed("set_payment_term", 11, 13) + listed("repair_edi", 12)),
    })


def test_a_later_list_of_the_same_day_bills_only_its_new_orders(spark, tmp_path):
    orders = table(spark, "sale_orders", [{"id": i, "name": n, "state": "done", "invoice_count": 0} for i, n in enumerate("AB")])
    store = DocumentStore(spark, str(tmp_path))
    for names in ("A", "AB", "AB"):
        t = Tables(spark, "unused", {"sale_orders": orders, "moves": table(spark, "moves", [{"id": 3}]), "order_lines": table(spark, "order_lines", []),
                                     "worklists": table(spark, "worklists", listed("global_invoice", *names))})
        outcomes = billing.store_global_invoice(t, store, "global_invoice", RUN_DATE)
        assert {r.so_name: r.outcome for r in outcomes.collect()} == dict.fromkeys(names, "included")
    assert sorted((r.id, r.invoice_origin) for r in store.headers().collect()) == [(4, "A"), (5, "B")]
