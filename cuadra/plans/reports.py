"""What became of every request of a billing run, and how many requests met each outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cuadra.operators.units import per_order_outcome
from cuadra.plans import invoicing
from cuadra.sources.sinks import DocumentStore, write_report_csv
from cuadra.sources.tables import Tables
from cuadra.sources.worklists import worklist_keys

JOBS = ("credit_notes_daily_run", "invoice_per_unit", "invoice_per_order", "invoice_global")
OUTCOMES = ("created", "no_invoice", "not_in_origin", "has_credit_note", "invoiced", "included", "already_invoiced", "wrong_state",
            "no_fiscal_doc", "not_found")
COLUMNS = ["job", "order_name", "outcome", "marketplace_ref", "n_documents", "total", "source_invoice"]


def requests(t: Tables, credit: DataFrame, units: DataFrame | None = None, sheet: str = "global_invoice") -> DataFrame:
    """job, order_name, outcome of every request, each job looking at the tables alone; own_total is a global key's share.

    `units` holds the outcomes of invoicing per unit, if they are known already.
    """
    if units is None:
        units = invoicing.invoice_per_unit(t.sale_orders, t.order_lines, t.fiscal_docs).outcomes
    orders = invoicing.invoice_per_order(t.sale_orders, t.order_lines, t.fiscal_docs).outcomes
    listed = invoicing.invoice_global(worklist_keys(t.worklists, sheet, "so_name"), t.sale_orders, t.order_lines, sheet).outcomes
    rows = None
    for job, outcomes in zip(JOBS, (credit, per_order_outcome(units), orders, listed.withColumnsRenamed({"so_name": "order_name", "total": "own_total"}))):
        own = F.col("own_total") if "own_total" in outcomes.columns else F.lit(None).cast("decimal(28,2)")
        part = outcomes.select(F.lit(job).alias("job"), "order_name", "outcome", own.alias("own_total"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


def after_earlier_jobs(rows: DataFrame, billed: DataFrame) -> DataFrame:
    """Requests that a job would bill, but that an earlier job of the run billed or took the fiscal documents from.

    `billed` holds kind (unit, order, global) and order_name of the stored invoices.
    """
    kinds = billed.groupBy("order_name").agg(F.collect_set("kind").alias("kinds"))
    own_kind = F.when(F.col("job") == "invoice_per_order", "order").when(F.col("job") == "invoice_global", "global")
    lost = F.col("outcome").isin("invoiced", "included") & own_kind.isNotNull() & ~F.coalesce(F.array_contains("kinds", own_kind), F.lit(False))
    return rows.join(kinds, "order_name", "left").withColumn(
        "outcome", F.when(lost & F.col("kinds").isNotNull(), "already_invoiced").when(lost, "no_fiscal_doc").otherwise(F.col("outcome"))).drop("kinds")


def stored_documents(invoices: DocumentStore, notes: DocumentStore) -> DataFrame:
    """job, order_name, document, amount_total and source_invoice of the stored invoices per unit or order and of the credit notes."""
    job = F.when(F.col("kind") == "unit", "invoice_per_unit").when(F.col("kind") == "order", "invoice_per_order")
    amount = F.col("amount_total").cast("decimal(28,2)").alias("amount_total")
    return (invoices.headers().select(job.alias("job"), "order_name", F.col("id").alias("document"), amount, F.lit(None).cast("string").alias("source_invoice"))
            .filter("job is not null")
            .unionByName(notes.headers().select(F.lit(JOBS[0]).alias("job"), "order_name", F.col("id").alias("document"), amount,
                                                F.col("invoice_name").alias("source_invoice"))))


def report(rows: DataFrame, documents: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per request with its marketplace reference and what was created for it; `documents` lists the documents."""
    def joined(column: str) -> F.Column:
        return F.array_join(F.array_sort(column), ", ")
    created = documents.groupBy("job", "order_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_total").alias("created_total"), F.collect_set("source_invoice").alias("sources"),
        F.collect_list(F.col("document").cast("string")).alias("ids"))
    refs = orders.select(F.col("name").alias("order_name"), F.col("channel_order_reference").alias("marketplace_ref"))
    included = F.col("outcome") == "included"
    return (rows.join(created, ["job", "order_name"], "left").join(refs, "order_name", "left").select(
        "job", "order_name", "outcome", "marketplace_ref", F.when(included, 1).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_documents"),
        F.when(included, F.col("own_total")).otherwise(F.col("created_total")).cast("decimal(28,2)").alias("total"),
        F.when(F.size("sources") > 0, joined("sources")).alias("source_invoice"), joined("ids").alias("documents")))


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Writes the long report as CSV, and counts its requests per job and outcome in the same pass; returns the counts."""
    seen = Observation("requests")
    counts = [F.count_if((F.col("job") == j) & (F.col("outcome") == o)).alias(f"{j}/{o}") for j in JOBS for o in OUTCOMES]
    write_report_csv(rows.observe(seen, F.count(F.lit(1)).alias("all"), *counts), f"{path}/requests")
    found = dict(seen.get)
    if found.pop("all") != sum(found.values()):
        raise ValueError("the report has a job or outcome without a count")
    table = rows.sparkSession.createDataFrame([(*name.split("/"), n) for name, n in found.items() if n], "job string, outcome string, n bigint")
    write_report_csv(table.coalesce(1), f"{path}/counts")
    return table
