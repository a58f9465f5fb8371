"""A night's billing: stored invoices of every kind, stored credit notes, and their links to the sale orders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import int_list, norm_uuid
from cuadra.operators.fiscal import documented_orders, match_files
from cuadra.operators.units import per_order_outcome
from cuadra.plans import credit_notes, invoicing, reports
from cuadra.policy import POLICY, Period
from cuadra.sources.shared import materialize
from cuadra.sources.sinks import DocumentStore, Part, write_report_csv, write_snapshot
from cuadra.sources.tables import Tables
from cuadra.sources.versions import TableVersions, apply_changes
from cuadra.sources.worklists import worklist_keys
from cuadra.streaming import intake

# What a stored invoice's lines, files and other rows carry besides its doc_key.
OWNER = ("run_date", "document_id")


def last_id(moves: DataFrame, *stores: DocumentStore) -> int:
    """The largest document id in use."""
    return max(moves.agg(F.max("id").alias("m")).first()["m"] or 0, *(s.top_id() for s in stores))


def store_notes(store: DocumentStore, notes: DataFrame, lines: DataFrame, moves: DataFrame, *others: DocumentStore) -> DataFrame:
    """Stores the missing credit notes under new ids and returns them."""
    return store.write(notes, lines, ids_above=last_id(moves, store, *others))


def store_and_link(t: Tables, notes: DataFrame, lines: DataFrame, path: str, run_date: dt.date | None = None) -> DataFrame:
    """Stores credit notes under `path` and writes the sale orders anew with the ids of all its notes; returns the changed orders."""
    store = DocumentStore(t.spark, f"{path}/credit_notes")
    store_notes(store, notes, lines, t.moves)
    links = store.headers().select("order_name", F.col("id").alias("document_id"), F.lit("note").alias("kind"))
    return write_links(t.sale_orders, links, path, run_date)


def store_invoices(store: DocumentStore, invoices: DataFrame, lines: Part, t: Tables, run_date: dt.date,
                   ids_above: int | None = None, **parts: Part) -> DataFrame:
    """Stores the missing invoices with their lines, fiscal files and fiscal status rows, and returns them."""
    headers = invoicing.stamped(invoices, t.fiscal_files).withColumn("run_date", F.lit(run_date))
    return store.write(headers, lines, ids_above=last_id(t.moves, store) if ids_above is None else ids_above,
                       attachments=lambda new: invoicing.attachments(new, t.fiscal_files, *OWNER),
                       edi_docs=lambda new: new.filter("edi_state is not null").select(
                           "doc_key", "edi_format_id", F.col("edi_state").alias("state"), *OWNER), **parts)


def lines_of_units(t: Tables) -> Part:
    """The lines of unit invoices, as they follow from the stored invoices."""
    return lambda new: invoicing.unit_lines(new, t.order_lines, *OWNER)


def daily_invoices(t: Tables, store: DocumentStore, run_date: dt.date, ids_above: int, sheet: str = "global_invoice") -> DataFrame | None:
    """Invoices per unit, then per order, then one for a work list; each leaves out what was billed before it.

    Orders and fiscal documents of stored invoices count as billed, so a repeated run stores nothing more.
    Returns the outcome of every unit where no stored invoice had a say in it.
    """
    orders, docs, stored, linked = t.sale_orders, t.fiscal_docs, store.headers(), store.part("orders")
    unit_orders, billed = orders, None
    if stored is not None:
        docs = _unused(docs, stored)
        billed = stored.filter(F.col("kind") == "unit")
        unit_orders = _unbilled(orders, linked.filter(F.col("kind") != "unit"))
        orders = _unbilled(orders, linked)

    units = invoicing.invoice_per_unit(unit_orders, t.order_lines, docs, billed=billed)
    unit_headers = materialize(units.invoices.withColumn("kind", F.lit("unit")), "unit-invoices")
    rest = _unbilled(orders, unit_headers)
    per_order = invoicing.invoice_per_order(rest, t.order_lines, docs, used=unit_headers)
    order_headers = materialize(per_order.invoices.withColumn("kind", F.lit("order")), "order-invoices")
    listed = invoicing.invoice_global(worklist_keys(t.worklists, sheet, "so_name"), _unbilled(rest, order_headers),
                                      t.order_lines, sheet, run_date)
    included = listed.outcomes.filter(F.col("outcome") == "included")
    global_orders = materialize(listed.orders.join(included.withColumnRenamed("so_name", "order_name"), "order_name").select(
        "doc_key", F.lit("global").alias("kind"), "order_name", "untaxed", "total"), "global-invoice-orders")
    amounts = global_orders.groupBy("doc_key").agg(F.sum("untaxed").alias("amount_untaxed"), F.sum("total").alias("amount_total"))
    global_header = listed.invoices.withColumn("kind", F.lit("global")).join(amounts, "doc_key")

    headers = unit_headers
    for more in (order_headers, global_header):
        headers = headers.unionByName(more, allowMissingColumns=True)
    headers = headers.withColumns({c: F.col(c).cast("decimal(28,2)") for c in ("amount_untaxed", "amount_total")})
    others = per_order.invoice_lines.unionByName(listed.invoice_lines)

    def lines(new: DataFrame) -> DataFrame:
        return lines_of_units(t)(new.filter("kind = 'unit'")).unionByName(
            others.join(new.filter("kind <> 'unit'").select("doc_key", *OWNER), "doc_key"))

    def of_orders(new: DataFrame) -> DataFrame:
        several = global_orders.select("doc_key", "kind", "order_name").join(new.filter("kind = 'global'").select("doc_key", *OWNER), "doc_key")
        return new.filter("kind <> 'global'").select("doc_key", "kind", "order_name", *OWNER).unionByName(several)

    messages = global_header.select("doc_key", F.concat(F.lit("Global invoice of the orders "), "invoice_origin").alias("body"))
    store_invoices(store, headers, lines, t, run_date, ids_above, orders=of_orders, messages=messages)

    report = (per_order_outcome(units.outcomes).select(F.lit("invoice_per_unit").alias("job"), F.col("order_name").alias("request"), "outcome")
              .unionByName(per_order.outcomes.select(F.lit("invoice_per_order").alias("job"), F.col("order_name").alias("request"), "outcome"))
              .unionByName(listed.outcomes.select(F.lit("invoice_global").alias("job"), F.col("so_name").alias("request"), "outcome")))
    write_run_report(report, store.path, run_date)
    return units.outcomes if stored is None else None


def store_global_invoice(t: Tables, store: DocumentStore, sheet: str, run_date: dt.date) -> DataFrame:
    """Stores one invoice for the listed orders that the store hasn't billed yet; returns the outcome of every listed key."""
    keys, stored = worklist_keys(t.worklists, sheet, "so_name"), store.part("orders")
    run = invoicing.invoice_global(keys, t.sale_orders, t.order_lines, sheet, run_date)
    new = run if stored is None else invoicing.invoice_global(keys, _unbilled(t.sale_orders, stored), t.order_lines, sheet, run_date)
    store.write(new.invoices.withColumn("run_date", F.lit(run_date)), new.invoice_lines, ids_above=last_id(t.moves, store), orders=new.orders)
    return run.outcomes


def stamp_arrived(t: Tables, arriving: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """Bills the orders with a fiscal document as drafts, and posts those whose fiscal file has arrived; returns what became of each file.

    The posted invoices, their files and their status rows appear together as a new
    version. Later calls with the same `path` take up only files that arrived since.
    """
    store, versions = DocumentStore(t.spark, f"{path}/drafts"), TableVersions(t.spark, f"{path}/stamped")
    waiting = t.with_table("fiscal_files", t.fiscal_files.limit(0)).with_table("worklists", t.worklists.limit(0))
    daily_invoices(waiting, store, run_date, last_id(t.moves, store))
    drafts = store.headers().drop("write_id")
    files = intake.take_up(arriving, path)
    found = materialize(match_files(files, drafts.select("doc_key", "order_name", "unit_no", "uuid")), "arrived-files")
    stamped = found.filter("outcome = 'stamped'").select("doc_key", "path", F.concat("uuid", F.lit(".xml")).alias("name"))
    status = {"state": F.lit("posted"), "edi_state": F.lit("sent"), "edi_format_id": F.lit(POLICY.edi_format_id).cast("bigint")}
    posted = stamped.select(F.lit("update").alias("op"), "doc_key", F.col("name").alias("attachment_name"), F.col("path").alias("attachment_path"),
                            *[v.alias(c) for c, v in status.items()])
    versions.publish({
        "invoices": versions.write("invoices", apply_changes(drafts, posted, "doc_key")),
        "attachments": versions.write("attachments", stamped.join(files.select("path", "content"), "path").select("doc_key", "name", "content")),
        "edi_docs": versions.write("edi_docs", posted.select("doc_key", "edi_format_id", F.col("edi_state").alias("state")))}, versions.latest())
    return found.drop("doc_key")


def close_months(t: Tables, store: DocumentStore, run_date: dt.date) -> DataFrame:
    """Bills completed orders without invoice and fiscal document by month and channel; returns all such invoices.

    Orders that the store has billed before are left out of the new ones.
    """
    documented = documented_orders(t.fiscal_docs, t.sale_orders, t.order_xref).withColumnRenamed("order_name", "name")
    left = t.sale_orders.filter("state = 'done' and invoice_count < 1").join(documented, "name", "left_anti")
    run, stored = invoicing.invoice_months(left, t.order_lines), store.part("orders")
    new = run if stored is None else invoicing.invoice_months(left.join(stored.select(F.col("order_name").alias("name")), "name", "left_anti"), t.order_lines)
    messages = new.invoices.select("doc_key", F.concat(F.lit("Global invoice of the orders "), "invoice_origin").alias("body"))
    store.write(new.invoices.withColumn("run_date", F.lit(run_date)), new.invoice_lines, ids_above=last_id(t.moves, store),
                orders=new.orders, messages=messages)
    return run.outcomes


def _unbilled(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders, those of the given invoices marked as invoiced and out of reach of fiscal documents."""
    hit = invoices.select(F.col("order_name").alias("_billed")).distinct()
    marked = F.col("_billed").isNotNull()
    return (orders.join(hit, orders.name == hit._billed, "left")
            .withColumns({"invoice_count": F.when(marked, F.greatest("invoice_count", F.lit(1))).otherwise(F.col("invoice_count")),
                          "channel_order_reference": F.when(~marked, F.col("channel_order_reference"))})
            .drop("_billed"))


def _unused(docs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Fiscal documents that none of the invoices carries."""
    used = invoices.select(F.col("uuid").alias("_used")).filter("_used is not null")
    return docs.join(used, norm_uuid(docs.uuid) == used._used, "left_anti")


def stored_invoices(store: DocumentStore) -> DataFrame:
    """One row per stored invoice; a global one has no order, document or term of its own."""
    own = F.col("kind") != "global"
    return store.headers().select(
        "kind", "order_name", "unit_no", "state", "uuid", F.when(own, F.col("invoice_date")).alias("invoice_date"),
        F.when(own, F.col("payment_term_id")).alias("payment_term_id"), "attachment_name", "edi_state", "amount_total")


def write_links(orders: DataFrame, links: DataFrame, path: str, run_date: dt.date | None = None) -> DataFrame:
    """Writes the sale orders anew with linked document ids (order_name, document_id, kind); returns the changed orders.

    Ids that an order already lists are not new, so linking twice changes nothing.
    """
    old = F.array_distinct(F.coalesce(int_list("invoice_ids"), F.array().cast("array<bigint>")))
    notes = F.col("kind") == "note"
    per_order = links.groupBy(F.col("order_name").alias("name")).agg(
        F.collect_set(F.when(notes, F.col("document_id"))).alias("_notes"),
        F.collect_set(F.when(~notes, F.col("document_id"))).alias("_invoices"))
    # Orders without documents get empty lists.
    empty = F.array().cast("array<bigint>")
    joined = (orders.join(per_order, "name", "left").withColumn("_old", old)
              .withColumns({c: F.array_except(F.coalesce(c, empty), "_old") for c in ("_notes", "_invoices")})
              .withColumn("_new", F.array_sort(F.concat("_invoices", "_notes"))))
    changed = F.size("_new") > 0
    text = F.concat(F.lit("["), F.array_join(F.concat("_old", "_new"), ", "), F.lit("]"))
    written = write_snapshot(joined.withColumns({
        "old_count": F.size("_old"), "new_invoices": F.size("_invoices"), "new_notes": F.size("_notes"),
        "invoice_ids": F.when(changed, text).otherwise(F.col("invoice_ids")),
        "invoice_count": F.when(changed, F.size("_old") + F.size("_new")).otherwise(F.col("invoice_count")),
    }).drop("_old", "_new", "_notes", "_invoices"), _new_folder(path, "sale_orders", run_date))
    return written.filter("new_invoices + new_notes > 0").select(
        F.col("name").alias("order_name"), "new_invoices", "new_notes", "old_count", "invoice_count")


def store_night(t: Tables, path: str, period: Period, run_date: dt.date) -> tuple[DocumentStore, DocumentStore, DataFrame, DataFrame | None]:
    """Stores all invoices and credit notes of a night; returns both stores, the outcome of every refunded order, and what `daily_invoices` returns."""
    invoices, notes = DocumentStore(t.spark, f"{path}/invoices"), DocumentStore(t.spark, f"{path}/credit_notes")
    units = daily_invoices(t, invoices, run_date, last_id(t.moves, invoices, notes))
    run = credit_notes.daily_run(credit_notes.CreditInputs.from_tables(t, period, run_date), t.move_lines)
    store_notes(notes, run.notes, run.note_lines, t.moves, invoices)
    return invoices, notes, run.outcomes, units


def billing_cycle(t: Tables, path: str, period: Period, run_date: dt.date) -> DataFrame:
    """All invoices and credit notes of a night, stored under `path` and linked to their orders."""
    invoices, notes, outcomes, _ = store_night(t, path, period, run_date)
    counts = outcomes.groupBy("rule", "outcome").agg(F.count(F.lit(1)).alias("n"))
    write_run_report(counts.select(F.lit("credit_notes_daily_run").alias("job"), "rule", "outcome", "n"), path, run_date)
    links = invoices.part("orders").select("order_name", "document_id", "kind").unionByName(
        notes.headers().select("order_name", F.col("id").alias("document_id"), F.lit("note").alias("kind")))
    return write_links(t.sale_orders, links, path, run_date)


def billing_report(t: Tables, path: str, period: Period, run_date: dt.date) -> DataFrame:
    """A night's billing, reported request by request and written with its counts per job and outcome."""
    invoices, notes, outcomes, units = store_night(t, path, period, run_date)
    rows = reports.after_earlier_jobs(reports.requests(t, outcomes, units), invoices.part("orders"))
    rows = materialize(reports.report(rows, reports.stored_documents(invoices, notes), t.sale_orders), "billing-report")
    reports.write_report(rows, _new_folder(path, "reports", run_date))
    return rows.select(reports.COLUMNS)


def write_run_report(rows: DataFrame, path: str, run_date: dt.date) -> None:
    """A run's report as CSV, in a folder of its own under `path`."""
    write_report_csv(rows, _new_folder(path, "reports", run_date))


def _new_folder(path: str, name: str, run_date: dt.date | None) -> str:
    return f"{path}/{name}/{run_date or 'run'}-{uuid.uuid4().hex[:12]}"
