"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job returns its result DataFrame lazily; jobs that store documents or
snapshots take the target folder as an argument, defaulting to a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators import fiscal, links, prices, refunds
from cuadra.operators.units import explode_units as _explode_units
from cuadra.operators.units import pair_units_with_docs as _pair_units
from cuadra.plans import audits, billing, corrections, credit_notes, invoicing, releases, reports
from cuadra.plans.credit_notes import CreditInputs
from cuadra.policy import DEFAULT_PERIOD, POLICY, RUN_DATE, Period
from cuadra.session import new_work_path
from cuadra.sources import ingest, worklists as wl
from cuadra.sources.shared import materialize
from cuadra.sources.sinks import AuditLog, DocumentStore, Part, write_report_csv
from cuadra.sources.tables import Tables
from cuadra.sources.versions import TableVersions, with_new_ids
from cuadra.streaming import fiscal_docs as fiscal_stream
from cuadra.streaming import intake
from cuadra.streaming import refunds as refund_stream


def _ins(spark, root, period=DEFAULT_PERIOD, run_date=RUN_DATE, persist=False) -> CreditInputs:
    """Credit inputs; persist only when several rules share the intermediates."""
    return CreditInputs.from_tables(Tables(spark, root), period, run_date, persist)


# ---------------------------------------------------------------- refunds

def refunds_by_order(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return refunds.refunds_by_order(t.payments, t.order_items, period)


def refunds_by_pack(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return refunds.refunds_by_pack(t.payments, t.order_items, period)


def refunds_by_sku(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return refunds.refunds_by_sku(t.payments, t.order_items, period)


def settlement_refunds(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return refunds.settlement_refunds(Tables(spark, root).settlements, period)


def attach_refunds(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return refunds.marketplace_refunds(t.sale_orders, t.payments, t.order_items, period)


def refunds_by_status(spark: SparkSession, root: str) -> DataFrame:
    return refunds.refunds_by_status(Tables(spark, root).payments)


def refund_gap_classes(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return refunds.refund_gap_classes(refunds.marketplace_refunds(t.sale_orders, t.payments, t.order_items, period),
                                      t.moves)


def sku_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prices.sku_unit_prices(t.order_lines, t.products)


def single_product_orders(spark: SparkSession, root: str) -> DataFrame:
    return prices.single_product_orders(Tables(spark, root).order_lines)


def refund_sku_matches(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return credit_notes.refund_sku_matches(_ins(spark, root, period))


# ---------------------------------------------------------------- links and guards

def invoices_by_origin(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.invoices_by_origin(t.moves, t.sale_orders)


def invoices_by_id_text(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.invoices_by_id_text(t.sale_orders, t.moves)


def orders_without_credit_note(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.without_credit_note(t.sale_orders.select("name"), t.moves, "name")


def orders_without_live_refund(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = t.sale_orders.select("name")
    ign = links.without_live_refund(names, t.moves, True).withColumn("ignore_cancelled", F.lit(True))
    cnt = links.without_live_refund(names, t.moves, False).withColumn("ignore_cancelled", F.lit(False))
    return ign.unionByName(cnt)


def origin_membership(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pairs = links.invoices_by_id_text(t.sale_orders, t.moves).select("order_name", "move_id")
    return links.flag_origin_membership(pairs, t.moves)


def scope_orders(spark: SparkSession, root: str, word: str = "mercado libre",
                 allow_sheet: str = "global_invoice", deny: DataFrame | None = None) -> DataFrame:
    """Billable orders of a channel; the allow list is a work-list sheet (empty means all)."""
    t = Tables(spark, root)
    scoped = fiscal.scoped_orders(t.sale_orders, word).select("name", "state")
    allow = wl.worklist_keys(t.worklists, allow_sheet, "so_name")
    allowed = scoped.join(allow, scoped.name == allow.so_name, "left_semi")
    if allow.isEmpty():
        allowed = scoped
    if deny is not None:
        allowed = allowed.join(deny, allowed.name == deny.columns[0], "left_anti")
    return allowed


# ---------------------------------------------------------------- credit notes

def credit_eligibility(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    ins = _ins(spark, root, period)
    cand = credit_notes.full_candidates("credit_full_global_payments", ins).select(
        "order_name", F.col("cand_move_id").alias("move_id"))
    return credit_notes.credit_eligibility(cand, ins.moves, ins.live_refund_origins()).select(
        "order_name", "move_id", "outcome")


def _credit(rule: str, spark: SparkSession, root: str, period: Period, run_date: dt.date, store_path: str | None) -> DataFrame:
    """Stores the notes that one rule drafts, links them to their orders and writes a report; returns the rule's outcome rows."""
    t = Tables(spark, root)
    run = credit_notes.run_rule(rule, CreditInputs.from_tables(t, period, run_date, persist=False), t.move_lines)
    path = (store_path or new_work_path(spark, rule.replace("_", "-"))).rstrip("/")
    billing.store_and_link(t, run.notes, run.note_lines, path, run_date)
    billing.write_run_report(run.outcomes.select("order_name", "outcome").distinct(), path, run_date)
    return run.outcomes


def credit_full_individual_payments(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                    store_path: str | None = None) -> DataFrame:
    """Fully refunded marketplace orders billed on their own invoice: reverse each posted invoice."""
    return _credit("credit_full_individual_payments", spark, root, period, run_date, store_path)


def credit_full_global_payments(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                store_path: str | None = None) -> DataFrame:
    """Fully refunded marketplace orders inside a public global invoice: credit the order's lines."""
    return _credit("credit_full_global_payments", spark, root, period, run_date, store_path)


def credit_full_individual_settlements(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                       store_path: str | None = None) -> DataFrame:
    """Fully refunded settlement-channel orders on their own invoice."""
    return _credit("credit_full_individual_settlements", spark, root, period, run_date, store_path)


def credit_full_global_settlements(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                   store_path: str | None = None) -> DataFrame:
    """Fully refunded settlement-channel orders inside a public global invoice."""
    return _credit("credit_full_global_settlements", spark, root, period, run_date, store_path)


def credit_partial_individual_payments(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                       store_path: str | None = None) -> DataFrame:
    """Marketplace orders refunded by whole units of a SKU, billed individually."""
    return _credit("credit_partial_individual_payments", spark, root, period, run_date, store_path)


def credit_partial_global_payments(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                   store_path: str | None = None) -> DataFrame:
    """Marketplace orders refunded by whole units of a SKU, billed in a global invoice."""
    return _credit("credit_partial_global_payments", spark, root, period, run_date, store_path)


def credit_partial_individual_settlements(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                          store_path: str | None = None) -> DataFrame:
    """Single-product settlement-channel orders refunded by whole units, billed individually."""
    return _credit("credit_partial_individual_settlements", spark, root, period, run_date, store_path)


def credit_partial_global_settlements(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                                      store_path: str | None = None) -> DataFrame:
    """Single-product settlement-channel orders refunded by whole units, billed globally."""
    return _credit("credit_partial_global_settlements", spark, root, period, run_date, store_path)


def credit_notes_daily_run(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                           store_path: str | None = None) -> DataFrame:
    """All eight rules over a period, with at most one credit-note action per order; stores the notes and a report."""
    path = (store_path or new_work_path(spark, "credit-run")).rstrip("/")
    run = _daily(spark, root, period, run_date)
    billing.store_notes(DocumentStore(spark, f"{path}/credit_notes"), run.notes, run.note_lines, Tables(spark, root).moves)
    billing.write_run_report(run.outcomes.groupBy("rule", "outcome").count(), path, run_date)
    return run.outcomes


def _daily(spark, root, period, run_date) -> credit_notes.DailyRun:
    t = Tables(spark, root)
    return credit_notes.daily_run(CreditInputs.from_tables(t, period, run_date), t.move_lines)


def write_credit_notes(spark: SparkSession, root: str, store_path: str, period: Period = DEFAULT_PERIOD,
                       run_date: dt.date = RUN_DATE) -> DataFrame:
    """Daily run that stores the missing notes and their lines; returns the newly stored headers."""
    run = _daily(spark, root, period, run_date)
    return billing.store_notes(DocumentStore(spark, store_path), run.notes, run.note_lines, Tables(spark, root).moves)


def resume_credit_notes(spark: SparkSession, root: str, store_path: str, period: Period = DEFAULT_PERIOD,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Reruns the daily run against a store: writes only missing notes and returns their order rows."""
    run = _daily(spark, root, period, run_date)
    new = billing.store_notes(DocumentStore(spark, store_path), run.notes, run.note_lines, Tables(spark, root).moves)
    return run.outcomes.join(new.select("order_name", "rule").distinct(), ["order_name", "rule"], "left_semi")


def documents_upsert(spark: SparkSession, root: str, store_path: str | None = None,
                     period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Writes one daily run's notes twice into one store; returns the store, one row per order."""
    store = DocumentStore(spark, store_path or new_work_path(spark, "documents"))
    run = _daily(spark, root, period, run_date)
    for _ in range(2):
        billing.store_notes(store, run.notes, run.note_lines, Tables(spark, root).moves)
    return (store.headers().groupBy("order_name", "rule", "run_date")
            .agg(F.sum("amount_total").cast("decimal(28,2)").alias("note_total"))
            .select("order_name", "rule", "note_total", "run_date"))


def unmatched_refunds(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return audits.unmatched_refunds(_ins(spark, root, period, persist=True))


def preview_candidates(spark: SparkSession, root: str, n: int = 50, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return credit_notes.preview_candidates(_ins(spark, root, period), n)


def document_messages(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD,
                      run_date: dt.date = RUN_DATE) -> DataFrame:
    ins = _ins(spark, root, period, run_date)
    run = credit_notes.run_rule("credit_full_individual_payments", ins)
    return credit_notes.document_messages(run, ins.moves)


def link_documents(spark: SparkSession, root: str, store_path: str | None = None, period: Period = DEFAULT_PERIOD,
                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores a daily run's notes and writes the sale orders anew with the notes' ids; returns the changed orders."""
    path = (store_path or new_work_path(spark, "linked")).rstrip("/")
    run = _daily(spark, root, period, run_date)
    return billing.store_and_link(Tables(spark, root), run.notes, run.note_lines, path).select("order_name", "old_count", "invoice_count")


def invoicing_daily_run(spark: SparkSession, root: str, store_path: str | None = None,
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores a night's invoices per unit, per order and for the work list; returns one row per stored invoice."""
    t = Tables(spark, root)
    store = DocumentStore(spark, store_path or new_work_path(spark, "invoices"))
    billing.daily_invoices(t, store, run_date, billing.last_id(t.moves, store))
    return billing.stored_invoices(store)


def billing_cycle(spark: SparkSession, root: str, store_path: str | None = None, period: Period = DEFAULT_PERIOD,
                  run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores a night's invoices and credit notes and links them to their orders; returns the orders that got any."""
    t = Tables(spark, root)
    return billing.billing_cycle(t, (store_path or new_work_path(spark, "billing")).rstrip("/"), period, run_date)


def over_credited_invoices(spark: SparkSession, root: str) -> DataFrame:
    return audits.over_credited_invoices(Tables(spark, root).moves)


def reconcile_fiscal_docs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.reconcile_fiscal_docs(t.fiscal_docs, t.moves)


def trace_fiscal_docs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fiscal.trace_fiscal_docs(t.fiscal_docs, t.sale_orders, t.order_xref)


def reused_fiscal_uuids(spark: SparkSession, root: str) -> DataFrame:
    return audits.reused_fiscal_uuids(Tables(spark, root).moves)


def credit_refunds_by_fiscal_uuid(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.credit_refunds_by_fiscal_uuid(t.fiscal_docs, t.moves, t.sale_orders, t.payments)


# ---------------------------------------------------------------- fiscal documents and invoices

def dedupe_fiscal_docs(spark: SparkSession, root: str) -> DataFrame:
    return fiscal.dedupe_fiscal_docs(Tables(spark, root).fiscal_docs)


def _matches(t: Tables, word: str = "walmart") -> DataFrame:
    return fiscal.match_fiscal_docs(t.fiscal_docs, fiscal.scoped_orders(t.sale_orders, word))


def fiscal_doc_matches(spark: SparkSession, root: str, word: str = "walmart") -> DataFrame:
    return _matches(Tables(spark, root), word).select("uuid", "order_name", "fecha")


def fiscal_docs_per_order(spark: SparkSession, root: str, word: str = "walmart") -> DataFrame:
    return fiscal.fiscal_docs_per_order(_matches(Tables(spark, root), word))


def first_fiscal_doc_per_order(spark: SparkSession, root: str, word: str = "walmart") -> DataFrame:
    t = Tables(spark, root)
    docs = fiscal.first_fiscal_doc(_matches(t, word)).select(
        F.lit("order_doc").alias("kind"), F.col("order_name").alias("owner"), F.col("uuid").alias("item"))
    att = fiscal.first_move_attachment(t.attachments).select(
        F.lit("move_attachment").alias("kind"), F.col("res_id").cast("string").alias("owner"),
        F.col("attachment_id").cast("string").alias("item"))
    return docs.unionByName(att)


def explode_units(spark: SparkSession, root: str) -> DataFrame:
    return _explode_units(Tables(spark, root).order_lines).select("line_id", "unit_no", "order_name", "product_id")


def pair_units_with_docs(spark: SparkSession, root: str, word: str = "walmart") -> DataFrame:
    t = Tables(spark, root)
    m = _matches(t, word)
    units = _explode_units(t.order_lines.join(m.select("order_name").distinct(), "order_name", "left_semi"))
    return _pair_units(units, m).select("order_name", "k", "line_id", "uuid")


def invoice_eligibility(spark: SparkSession, root: str, sheet: str = "global_invoice") -> DataFrame:
    t = Tables(spark, root)
    keys = wl.worklist_keys(t.worklists, sheet, "so_name")
    return invoicing.invoice_eligibility(keys, t.sale_orders).select("so_name", "outcome")


def _store(t: Tables, run: invoicing.InvoiceRun, path: str | None, run_date: dt.date, lines: Part | None = None) -> DataFrame:
    """Stores a run's invoices, stamped where their fiscal file exists, and its report; returns the outcome rows."""
    store = DocumentStore(t.spark, path or new_work_path(t.spark, "invoices"))
    billing.store_invoices(store, run.invoices, run.invoice_lines if lines is None else lines, t, run_date)
    billing.write_run_report(run.outcomes, store.path, run_date)
    return run.outcomes


def invoice_per_unit(spark: SparkSession, root: str, word: str = "walmart", store_path: str | None = None,
                     run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores one invoice per delivered unit that has a fiscal document; returns the outcome of every unit and rejected order."""
    t = Tables(spark, root)
    run = invoicing.invoice_per_unit(t.sale_orders, t.order_lines, t.fiscal_docs, word)
    return _store(t, run, store_path, run_date, billing.lines_of_units(t))


def invoice_per_unit_unguarded(spark: SparkSession, root: str, word: str = "walmart", store_path: str | None = None,
                               run_date: dt.date = RUN_DATE) -> DataFrame:
    """The same for orders that may have been invoiced before."""
    t = Tables(spark, root)
    run = invoicing.invoice_per_unit(t.sale_orders, t.order_lines, t.fiscal_docs, word, guard_invoiced=False)
    return _store(t, run, store_path, run_date, billing.lines_of_units(t))


def write_unit_invoices(spark: SparkSession, root: str, store_path: str, word: str = "walmart",
                        run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per-unit invoicing of the units missing from the store, with documents it doesn't use yet; returns the new ones."""
    t = Tables(spark, root)
    store = DocumentStore(spark, store_path)
    run = invoicing.invoice_per_unit(t.sale_orders, t.order_lines, t.fiscal_docs, word, billed=store.headers())
    return billing.store_invoices(store, run.invoices, billing.lines_of_units(t), t, run_date)


def resume_unit_invoices(spark: SparkSession, root: str, store_path: str, word: str = "walmart",
                         run_date: dt.date = RUN_DATE) -> DataFrame:
    """Outcome rows of the invoices this rerun had to create."""
    new = write_unit_invoices(spark, root, store_path, word, run_date)
    return new.select(*invoicing.UNIT_COLUMNS)


def invoice_per_order(spark: SparkSession, root: str, word: str = "linio", store_path: str | None = None,
                      run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores one invoice per order that has a fiscal document; returns the outcome of every such order."""
    t = Tables(spark, root)
    return _store(t, invoicing.invoice_per_order(t.sale_orders, t.order_lines, t.fiscal_docs, word), store_path, run_date)


def invoice_per_sku(spark: SparkSession, root: str, word: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return invoicing.invoice_per_sku(t.sale_orders, t.order_lines, t.products, word).outcomes


def invoice_per_sku_outcomes(spark: SparkSession, root: str, store_path: str | None = None,
                             run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores one draft invoice per order and SKU with its lines, and a report; returns the outcome of every order."""
    t = Tables(spark, root)
    store = DocumentStore(spark, store_path or new_work_path(spark, "sku-invoices"))
    run = invoicing.bill_orders_per_sku(t.sale_orders, t.order_lines)
    store.write(run.invoices.withColumn("run_date", F.lit(run_date)), run.invoice_lines.drop("order_id"),
                ids_above=billing.last_id(t.moves, store))
    billing.write_run_report(run.outcomes.select("order_name", "outcome").distinct(), store.path, run_date)
    return run.outcomes


def invoice_global(spark: SparkSession, root: str, sheet: str = "global_invoice", store_path: str | None = None,
                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores one draft invoice for the work list's orders that no global invoice of the store covers; returns all keys' outcomes."""
    t = Tables(spark, root)
    store = DocumentStore(spark, store_path or new_work_path(spark, "global-invoice"))
    outcomes = billing.store_global_invoice(t, store, sheet, run_date)
    billing.write_run_report(outcomes, store.path, run_date)
    return outcomes


def write_global_invoice(spark: SparkSession, root: str, store_path: str, sheet: str = "global_invoice",
                         run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores a work list's global invoice; returns the headers of this run date."""
    invoice_global(spark, root, sheet, store_path, run_date)
    return DocumentStore(spark, store_path).headers().filter(F.col("run_date") == run_date)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.document_links(t.sale_orders, t.moves)


def marketplace_collections(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.marketplace_collections(t.sale_orders, t.payments, t.order_items, t.settlements)


def month_end_invoicing(spark: SparkSession, root: str, store_path: str | None = None, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores a draft global invoice per month and channel for completed orders that nothing has billed; returns all such invoices."""
    return billing.close_months(Tables(spark, root), DocumentStore(spark, store_path or new_work_path(spark, "month-end")), run_date)


def billing_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audits.billing_gaps(t.sale_orders, t.order_lines, t.moves, t.move_lines)


def refund_credit_balance(spark: SparkSession, root: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    t = Tables(spark, root)
    return audits.refund_credit_balance(t.sale_orders, t.moves, attach_refunds(spark, root, period),
                                        settlement_refunds(spark, root, period))


def validate_pickings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    listed = t.picking_worklist.withColumn("sheet", F.lit("validate_pickings"))
    return corrections.validate_pickings(listed, t.pickings).changes


def stamp_invoices(spark: SparkSession, root: str, word: str = "walmart") -> DataFrame:
    t = Tables(spark, root)
    run = invoicing.invoice_per_unit(t.sale_orders, t.order_lines, t.fiscal_docs, word)
    invoiced = run.outcomes.filter(F.col("outcome") == "invoiced")
    return invoicing.stamp_invoices(invoiced, t.fiscal_files)


def unbilled_orders(spark: SparkSession, root: str, month: str = "2023-11", word: str = "mercado libre") -> DataFrame:
    t = Tables(spark, root)
    return audits.unbilled_orders(t.sale_orders, t.fiscal_docs, month, word)


def run_report(spark: SparkSession, root: str, csv_path: str | None = None,
               period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Writes what each request of a credit-note, a per-unit and a global run leads to; returns the requests per job and outcome."""
    t = Tables(spark, root)
    daily = credit_notes.daily_run(CreditInputs.from_tables(t, period, run_date), t.move_lines)
    units = invoicing.invoice_per_unit(t.sale_orders, t.order_lines, t.fiscal_docs).invoices
    drafts = daily.notes.select(F.lit("credit_notes_daily_run").alias("job"), "order_name", F.col("ref").alias("document"), "amount_total",
                                F.col("invoice_name").alias("source_invoice")).unionByName(
        units.select(F.lit("invoice_per_unit").alias("job"), "order_name", F.col("uuid").alias("document"), "amount_total",
                     F.lit(None).cast("string").alias("source_invoice")))
    rows = reports.requests(t, daily.outcomes).filter("job <> 'invoice_per_order'")
    return reports.write_report(reports.report(rows, drafts, t.sale_orders), csv_path or new_work_path(spark, "run-report"))


def billing_report(spark: SparkSession, root: str, store_path: str | None = None, period: Period = DEFAULT_PERIOD,
                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """Stores a night's invoices and credit notes; returns every request with its outcome and what was created for it."""
    return billing.billing_report(Tables(spark, root), (store_path or new_work_path(spark, "billing-report")).rstrip("/"), period, run_date)


# ---------------------------------------------------------------- corrections

def _publish(t: Tables, label: str, out: str | None, changes: dict[str, DataFrame], outcomes: DataFrame | None = None) -> dict[str, DataFrame]:
    """Publishes the changed tables as one new version under `out`, with the outcomes as CSV; returns the new tables."""
    versions = TableVersions(t.spark, out or new_work_path(t.spark, label))
    tables = releases.publish(t, versions, changes)
    if outcomes is not None:
        write_report_csv(outcomes, f"{versions.path}/reports/{versions.latest()}")
    return tables


def sync_delivered(spark: SparkSession, root: str, out: str | None = None, run_id: str = str(RUN_DATE)) -> DataFrame:
    """Publishes order_lines with the listed orders' lines delivered in full, and logs their old values once per run id."""
    t = Tables(spark, root)
    out = (out or new_work_path(spark, "delivered")).rstrip("/")
    c = corrections.sync_delivered(t.worklists, t.sale_orders, t.order_lines)
    AuditLog(spark, f"{out}/order_line_log").append(c.audit, run_id)
    _publish(t, "delivered", out, {"order_lines": corrections.line_updates(c.changes)}, c.unknown)
    return c.changes


def delivery_run(spark: SparkSession, root: str, out: str | None = None, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Publishes the listed stock transfers as done and the lines of fully shipped orders as delivered; returns these orders."""
    versions = TableVersions(spark, out or new_work_path(spark, "deliveries"))
    t = releases.current(Tables(spark, root), versions)
    run = corrections.deliver(t.picking_worklist, t.pickings, t.sale_orders, t.order_lines, run_date)
    rows = materialize(run.orders, "deliveries")
    AuditLog(spark, f"{versions.path}/order_line_log").append(run.log, f"after-{versions.latest()}")
    _publish(t, "deliveries", versions.path, {"pickings": run.picking_changes, "order_lines": run.line_changes}, run.ignored)
    return rows


def redate_drafts(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE, out: str | None = None) -> DataFrame:
    """Publishes moves with the listed drafts on the run date; returns every listed record's outcome."""
    t = Tables(spark, root)
    rows = corrections.redate_drafts(t.worklists, t.moves, run_date).changes
    new = corrections.move_updates(rows, "redated", invoice_date="new_date", invoice_payment_term_id="new_term")
    _publish(t, "redated", out, {"moves": new}, rows)
    return rows


def set_payment_term(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes moves with immediate payment on the listed ones; returns every listed record's outcome."""
    t = Tables(spark, root)
    rows = corrections.set_payment_term(t.worklists, t.moves).changes
    _publish(t, "terms", out, {"moves": corrections.move_updates(rows, "updated", invoice_payment_term_id="new_term")})
    return rows


def post_invoices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes moves with the listed drafts posted; returns every listed record's outcome."""
    t = Tables(spark, root)
    rows = corrections.post_invoices(t.worklists, t.moves).changes
    _publish(t, "posted", out, {"moves": corrections.move_updates(rows, "posted", state="new_state")})
    return rows


def repair_edi(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the repair of listed invoices' fiscal status; returns every listed record's outcome."""
    t = Tables(spark, root)
    rows = corrections.repair_edi(t.worklists, t.moves, t.attachments).changes
    _publish(t, "edi", out, {"edi_docs": with_new_ids(corrections.edi_changes(t.edi_docs, rows), t.edi_docs, "move_id"),
                             "moves": corrections.repair_updates(rows)})
    return rows


def redate_journal(spark: SparkSession, root: str, new_date: dt.date = dt.date(2024, 6, 28), out: str | None = None) -> DataFrame:
    """Publishes the journal and the moves with the listed invoices re-dated; returns each journal line's old and new dates."""
    t = Tables(spark, root)
    c = corrections.redate_journal(t.worklists, t.moves, t.move_lines, new_date)
    _publish(t, "journal", out, {"move_lines": corrections.journal_updates(c.changes), "moves": corrections.header_updates(c.audit)})
    return c.changes


def apply_move_changes(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE, out: str | None = None) -> DataFrame:
    """Publishes moves after re-dating, payment terms and posting; returns what these may have changed of every move."""
    t = Tables(spark, root)
    r = corrections.redate_drafts(t.worklists, t.moves, run_date).changes
    s = corrections.set_payment_term(t.worklists, t.moves).changes
    p = corrections.post_invoices(t.worklists, t.moves).changes
    new = _publish(t, "moves", out, {"moves": corrections.work_list_updates(r, s, p)})["moves"]
    return new.select("id", "state", "invoice_date", "invoice_payment_term_id")


def apply_edi_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the fiscal status table and the moves after the repair, and reports the invoices without an attachment.

    Returns the new status table; old_id is NULL on the rows that the repair added.
    """
    t = Tables(spark, root)
    rows = corrections.repair_edi(t.worklists, t.moves, t.attachments).changes
    repaired = corrections.with_legacy_edi(rows, t.edi_docs)
    changes = materialize(with_new_ids(corrections.edi_changes(t.edi_docs, repaired), t.edi_docs, "move_id"), "edi-changes")
    new = _publish(t, "edi-repair", out, {"edi_docs": changes, "moves": corrections.repair_updates(repaired)},
                   rows.filter(F.col("outcome") == "no_attachment").select("record_id", "outcome"))["edi_docs"]
    added = changes.filter(F.col("op") == "insert").select(F.col("id").alias("_added"))
    return new.join(added, new.id == added._added, "left").select(
        F.when(F.col("_added").isNull(), F.col("id")).alias("old_id"), "move_id", "edi_format_id", "attachment_id", "state")


def apply_journal_redating(spark: SparkSession, root: str, out: str | None = None,
                           new_date: dt.date = dt.date(2024, 6, 28)) -> DataFrame:
    """Publishes the journal and the moves after the re-dating; returns each account's monthly totals before and after."""
    t = Tables(spark, root)
    c = corrections.redate_journal(t.worklists, t.moves, t.move_lines, new_date)
    new = _publish(t, "journal", out, {"move_lines": corrections.journal_updates(c.changes), "moves": corrections.header_updates(c.audit)})
    return corrections.monthly_totals(t.move_lines, new["move_lines"])


def release_corrections(spark: SparkSession, root: str, out: str | None = None, run_date: dt.date = RUN_DATE,
                        new_date: dt.date = dt.date(2024, 6, 28), run_id: str = str(RUN_DATE)) -> DataFrame:
    """Publishes all work-list corrections of four tables as one version; returns every record that differs from before."""
    versions = TableVersions(spark, out or new_work_path(spark, "release"))
    return releases.correct_all(Tables(spark, root), versions, run_date, new_date, run_id)


def split_worklist_batches(spark: SparkSession, root: str, batch_size: int = POLICY.batch_size) -> DataFrame:
    return wl.split_worklist_batches(Tables(spark, root).worklists, batch_size)


def worklist_unknown_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return wl.worklist_unknown_keys(t.worklists, t.sale_orders, t.moves)


# ---------------------------------------------------------------- ingest

def ingest_settlements(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores valid settlement rows by month and rejected ones with their reason; returns the valid rows."""
    typed = ingest.ingest_settlements(Tables(spark, root).settlements)
    return ingest.stored(typed, out or new_work_path(spark, "settlements"), {"month": F.date_format("fecha_date", "yyyy-MM")})


def ingest_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores valid payments by day and rejected ones with their reason; returns the valid rows."""
    typed = ingest.ingest_payments(Tables(spark, root).payments)
    return ingest.stored(typed, out or new_work_path(spark, "payments"), {"pay_day": F.col("pay_day")})


def ingest_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores all items with their checks, and those without an order or SKU once more by themselves; returns all."""
    typed = ingest.ingest_order_items(Tables(spark, root).order_items)
    return ingest.stored(typed, out or new_work_path(spark, "order-items"))


def ingest_sale_orders(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_sale_orders(Tables(spark, root).sale_orders).valid


def ingest_fiscal_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One file per fiscal UUID; files that aren't fiscal and UUIDs with several files are reported as CSV."""
    files, skipped, repeated = ingest.ingest_fiscal_files(Tables(spark, root).fiscal_files)
    out = (out or new_work_path(spark, "fiscal-files")).rstrip("/")
    write_report_csv(skipped, f"{out}/skipped")
    write_report_csv(repeated, f"{out}/repeated")
    return files


def load_worklist_files(spark: SparkSession, root: str, files: str, out: str | None = None) -> DataFrame:
    """Every line of the CSV work lists in `files` with the record that it names; broken lines are kept whole in a quarantine."""
    t = Tables(spark, root)
    # Read once: a broken line's text isn't kept by a scan that needs no other column.
    lines = materialize(wl.read_worklist_files(spark, files), "work-list-lines")
    lines.filter("broken is not null").select("sheet", "broken").write.parquet(f"{(out or new_work_path(spark, 'work-lists')).rstrip('/')}/broken")
    return wl.match_worklist_keys(lines, t.sale_orders, t.moves)


# ---------------------------------------------------------------- streams

def fiscal_file_intake(spark: SparkSession, root: str, path: str | None = None, folder: str | None = None, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Posts waiting invoices as their fiscal files arrive, in `folder` or as rows of the fiscal_files table; returns each file's outcome."""
    t = Tables(spark, root)
    # The table may be one file or a folder of them; the pattern fits both.
    arriving = (intake.arriving_files(spark, folder) if folder else
                spark.readStream.schema(t.fiscal_files.schema).parquet(f"{t.root}/fiscal_files.parque[t]"))
    return billing.stamp_arrived(t, arriving, (path or new_work_path(spark, "intake")).rstrip("/"), run_date)


def fiscal_docs_stream_dedupe(spark: SparkSession, root: str, out_path: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Streams the folder's fiscal_docs table through the stateful dedupe and returns the view."""
    return fiscal_stream.run_dedupe(spark, root, out_path or new_work_path(spark, "fiscal-view"),
                                    checkpoint or new_work_path(spark, "fiscal-ckpt"), glob="fiscal_docs.parquet")


def refund_stream_reconciliation(spark: SparkSession, root: str, out_path: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Streams the folder's payments table against its order items; returns per-order totals."""
    t = Tables(spark, root)
    return refund_stream.run_refund_totals(spark, root, t.order_items, out_path or new_work_path(spark, "refund-view"),
                                           checkpoint or new_work_path(spark, "refund-ckpt"), glob="payments.parquet")


def document_totals(spark: SparkSession, root: str) -> DataFrame:
    """Untaxed, tax and total of each move from its invoice lines, rounded per line."""
    from cuadra.operators.totals import document_totals as _totals
    t = Tables(spark, root)
    return _totals(t.move_lines)
