"""Work lists from CSV files and fiscal files from a folder, all made up for the test."""

import hashlib

import pytest

from cuadra.plans import billing
from cuadra.policy import RUN_DATE
from cuadra.sources import worklists as wl
from cuadra.sources.sinks import DocumentStore
from cuadra.sources.tables import Tables
from cuadra.streaming import intake
from tests.builders import d, table, ts


def test_csv_work_lists_keep_every_value_and_set_broken_lines_aside(spark, tmp_path):
    rows = [("global_invoice", 1, "SO1", None), ("global_invoice", 2, "", None), ("global_invoice", 3, None, None), ("global_invoice", 4, ' so1 ', None),
            ("global_invoice", 5, 'a "b", c\nd', None), ("post_invoices", 6, "SO1", 7), ("post_invoices", 7, None, 8), ("post_invoices", 8, None, None)]
    lists = spark.createDataFrame(rows, "sheet string, row_num int, so_name string, record_id long")
    wl.write_worklist_files(lists, f"{tmp_path}/lists")
    (tmp_path / "lists" / "total.csv").write_text("sheet,row_num,so_name,record_id\npost_invoices,Total,,8\n")
    lines = wl.read_worklist_files(spark, f"{tmp_path}/lists").cache()
    assert sorted(map(repr, map(tuple, lines.filter("broken is null").drop("broken").collect()))) == sorted(map(repr, rows))
    assert [(r.sheet, r.broken) for r in lines.filter("broken is not null").collect()] == [("post_invoices", "post_invoices,Total,,8")]
    orders = table(spark, "sale_orders", [{"id": 3, "name": "SO1"}, {"id": 4, "name": "so1 "}])
    got = {r.row_num: (r.status, r.target_id, r.suggestion) for r in wl.match_worklist_keys(lines, orders, table(spark, "moves", [{"id": 7}])).collect()}
    assert got == {1: ("found", 3, None), 2: ("empty", None, None), 3: ("empty", None, None), 4: ("similar", None, "SO1"), 5: ("unknown", None, None),
                   6: ("found", 7, None), 7: ("unknown", None, None), 8: ("empty", None, None), None: ("broken", None, None)}


def test_a_folder_is_read_once(spark, tmp_path):
    folder, path = tmp_path / "cfdi", str(tmp_path / "taken")
    for name in ("2024/01/A.xml", "2024/B.xml", "C.pdf", "2024/thumbs.db"):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(name.encode())
    files = intake.arriving_files(spark, str(folder))
    assert sorted(bytes(r.content) for r in intake.take_up(files, path).collect()) == [b"2024/01/A.xml", b"2024/B.xml"]
    (folder / "2024/D.xml").write_bytes(b"new")
    assert intake.take_up(files, path).count() == 3
    assert spark.read.parquet(f"{path}/files").filter("batch_id = 1").count() == 1
    assert intake.take_up(files, path).count() == 3


@pytest.fixture
def waiting(spark):
    order = {"id": 1, "name": "A", "state": "done", "invoice_count": 0, "channel": "Walmart", "team_name": "Walmart", "channel_order_reference": "F1"}
    return Tables(spark, "unused", {
        "sale_orders": table(spark, "sale_orders", [order]),
        "order_lines": table(spark, "order_lines", [{"id": 1, "order_id": 1, "order_name": "A", "sequence": 1, "product_id": 5, "qty_delivered": d(2),
                                                     "product_uom_qty": d(2), "price_unit": d(10), "discount": d(0)}]),
        "fiscal_docs": table(spark, "fiscal_docs", [{"uuid": u, "folio": "F1", "fecha": ts(f"2024-01-0{i} 00:00:00")} for i, u in ((1, "u1"), (2, "u2"))]),
        "fiscal_files": table(spark, "fiscal_files", []), "moves": table(spark, "moves", []), "worklists": table(spark, "worklists", [])})


def test_a_month_is_closed_once_and_later_orders_get_an_invoice_of_their_own(spark, tmp_path):
    store, order = DocumentStore(spark, str(tmp_path)), {"state": "done", "invoice_count": 0, "date_order": ts("2024-03-31 23:00:00")}
    for n in (2, 2, 3):
        orders = [{**order, "id": i, "name": f"S{i}", "channel": c} for i, c in enumerate([" Shop", "shop", None][:n])]
        t = Tables(spark, "unused", {"sale_orders": table(spark, "sale_orders", orders), "moves": table(spark, "moves", [{"id": 9}]),
                                     **{name: table(spark, name, []) for name in ("order_lines", "fiscal_docs", "order_xref")}})
        rows = billing.close_months(t, store, RUN_DATE).collect()
        assert sorted((r.channel or "", r.n_orders, r.n_lines) for r in rows) == [("", 1, 0), ("shop", 2, 0)][3 - n:]
    assert sorted((r.id, r.invoice_origin) for r in store.headers().collect()) == [(10, "S0, S1"), (11, "S2")]
