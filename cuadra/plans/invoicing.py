"""Invoices from sale orders: per unit, per order, per SKU, and one global invoice for many orders.

Per-unit and per-order invoicing start from fiscal documents already issued for
the marketplace orders: each created invoice carries one of them. Results are
`InvoiceRun`s: outcome rows, invoice headers and invoice lines to store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.functions.amounts import line_tax, line_untaxed
from cuadra.functions.predicates import has_tax
from cuadra.functions.text import doc_key, norm_uuid
from cuadra.operators.fiscal import first_fiscal_doc, match_fiscal_docs, scoped_orders
from cuadra.operators.units import explode_units, pair_units_with_docs
from cuadra.policy import POLICY, RUN_DATE
from cuadra.sources.shared import materialize

UNIT_COLUMNS = ["order_name", "unit_no", "order_line_id", "product_id", "outcome", "uuid", "invoice_date",
                "price_unit"]


@dataclass
class InvoiceRun:
    outcomes: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame
    orders: DataFrame | None = None  # doc_key and order_name, where an invoice has several orders


def order_guard(orders: DataFrame, guard_invoiced: bool = True) -> Column:
    """First match wins: wrong_state (not done), already_invoiced (count >= 1), else eligible."""
    outcome = F.when(F.col("state") != "done", "wrong_state")
    if guard_invoiced:
        outcome = outcome.when(F.col("invoice_count") >= 1, "already_invoiced")
    return outcome.otherwise("eligible")


def invoice_eligibility(requests: DataFrame, orders: DataFrame, key: str = "so_name",
                        guard_invoiced: bool = True) -> DataFrame:
    """Classify requested order names: not_found, wrong_state, already_invoiced or eligible."""
    o = orders.select(F.col("name").alias("_name"), "state", "invoice_count")
    j = requests.join(o, requests[key] == o._name, "left")
    outcome = F.when(F.col("_name").isNull(), "not_found").otherwise(order_guard(orders, guard_invoiced))
    return j.select(key, outcome.alias("outcome"), "_name", "state", "invoice_count")


def _invoice_header(orders: DataFrame) -> DataFrame:
    """Header values an invoice copies from its order."""
    return orders.select(
        F.col("name").alias("order_name"), F.col("id").alias("order_id"), "currency_id", "note", "medium_id",
        "source_id", "user_id", "team_id", "partner_id", "partner_shipping_id", "fiscal_position_id",
        "payment_term_id", "reference", "transaction_ids")


def _lines_out(lines: DataFrame, qty: Column, key: Column, *more: str) -> DataFrame:
    """Invoice lines copied from order lines: first tax only, linked back to the order line."""
    untaxed = line_untaxed(qty, F.col("price_unit"), F.col("discount"))
    first_tax = F.slice(F.coalesce(F.col("tax_id"), F.array().cast("array<bigint>")), 1, 1)
    return lines.select(
        key.alias("doc_key"), "order_name", "sequence", "display_type", "name", "product_id",
        F.col("product_uom").alias("product_uom_id"), qty.cast("decimal(18,4)").alias("quantity"),
        "price_unit", "discount", "analytic_tag_ids", first_tax.alias("tax_ids"),
        F.array(F.col("id")).alias("sale_line_ids"), untaxed.alias("untaxed"),
        line_tax(untaxed, has_tax("tax_id")).alias("tax"), *more)


# ---------------------------------------------------------------- per unit

def invoice_per_unit(orders: DataFrame, lines: DataFrame, docs: DataFrame, word: str = "walmart",
                     guard_invoiced: bool = True, billed: DataFrame | None = None) -> InvoiceRun:
    """One invoice of quantity 1 per delivered unit, each with its own fiscal document.

    billed holds stored unit invoices (order_line_id, line_unit, uuid); neither their units
    nor their documents are used again.

    Requests are scoped orders with at least one matched document; a rejected
    request gives one row with unit_no 0. Units beyond the documents get
    outcome no_fiscal_doc and no invoice.
    """
    scoped = scoped_orders(orders, word)
    matches = match_fiscal_docs(docs, scoped)
    billed_units = None
    if billed is not None:
        matches = matches.join(billed.select("uuid"), "uuid", "left_anti")
        billed_units = billed.select(F.col("order_line_id").alias("line_id"), F.col("line_unit").alias("unit_no"))
    # Requests, units and documents all start from the matches, so they are computed once.
    matches = materialize(matches, "matched-documents")
    requests = scoped.join(matches.select("order_name").distinct(), scoped.name == F.col("order_name"),
                           "left_semi")
    checked = requests.select(F.col("name").alias("order_name"), order_guard(requests, guard_invoiced)
                              .alias("guard"))
    rejected = checked.filter(F.col("guard") != "eligible").select(
        "order_name", F.lit(0).alias("unit_no"), F.lit(None).cast("bigint").alias("order_line_id"),
        F.lit(None).cast("bigint").alias("product_id"), F.col("guard").alias("outcome"),
        F.lit(None).cast("string").alias("uuid"), F.lit(None).cast("date").alias("invoice_date"),
        F.lit(None).cast("decimal(18,6)").alias("price_unit"))
    eligible = checked.filter(F.col("guard") == "eligible").select("order_name")
    units = explode_units(lines.join(eligible, "order_name", "left_semi"))
    eligible_matches = matches.join(eligible, "order_name", "left_semi")
    paired = pair_units_with_docs(units, eligible_matches, billed_units)
    invoiced = F.col("uuid").isNotNull()
    unit_rows = paired.select(
        "order_name", F.col("k").alias("unit_no"), F.col("line_id").alias("order_line_id"), "product_id",
        F.when(invoiced, "invoiced").otherwise("no_fiscal_doc").alias("outcome"), "uuid",
        F.to_date("fecha").alias("invoice_date"), "price_unit", F.col("unit_no").alias("line_unit"), "discount", "tax_id")
    # Invoices, lines and outcome rows all start here, so it is computed once.
    outcomes = materialize(unit_rows.unionByName(rejected, allowMissingColumns=True), "unit-outcomes")
    done = outcomes.filter(F.col("outcome") == "invoiced")
    key = doc_key(F.lit("out_invoice"), F.col("order_name"), F.col("order_line_id"), F.col("line_unit"))
    untaxed = line_untaxed(F.lit(1), F.col("price_unit"), F.col("discount"))
    headers = (done.join(_invoice_header(scoped).drop("payment_term_id"), "order_name")
               .select(key.alias("doc_key"), "*", F.lit("out_invoice").alias("move_type"), F.col("order_name").alias("invoice_origin"),
                       F.lit(POLICY.default_journal_id).alias("journal_id"), F.col("uuid").alias("l10n_mx_edi_cfdi_uuid"),
                       F.lit(POLICY.immediate_term_id).cast("bigint").alias("payment_term_id"), untaxed.alias("amount_untaxed"),
                       (untaxed + line_tax(untaxed, has_tax("tax_id"))).alias("amount_total"))
               .drop("discount", "tax_id"))
    return InvoiceRun(outcomes.select(UNIT_COLUMNS), headers, unit_lines(done.withColumn("doc_key", key), lines))


def unit_lines(invoices: DataFrame, lines: DataFrame, *more: str) -> DataFrame:
    """The line of each unit invoice, copied from its order line at quantity 1; `more` names invoice columns to keep."""
    ol = lines.select("id", "sequence", "display_type", "name", "product_id", "product_uom", "price_unit", "discount",
                      "analytic_tag_ids", "tax_id")
    joined = invoices.select("doc_key", "order_name", "order_line_id", *more).join(ol, F.col("order_line_id") == ol.id)
    return _lines_out(joined, F.lit(1), F.col("doc_key"), *more)


# ---------------------------------------------------------------- per order

def invoice_per_order(orders: DataFrame, lines: DataFrame, docs: DataFrame, word: str = "linio",
                      used: DataFrame | None = None) -> InvoiceRun:
    """One invoice per order with all its lines at product_qty, stamped with its first document.

    used holds the uuid of documents that other invoices carry; they are left out.
    """
    scoped = scoped_orders(orders, word)
    matches = match_fiscal_docs(docs, scoped)
    if used is not None:
        matches = matches.join(used.select("uuid"), "uuid", "left_anti")
    first = first_fiscal_doc(matches)
    req = scoped.join(first, scoped.name == first.order_name)
    outcome = F.when(order_guard(req) == "eligible", "invoiced").otherwise(order_guard(req))
    # Outcomes and lines both start from the requests, so they are computed once.
    req = materialize(req.select("order_name", outcome.alias("outcome"), "uuid", "fecha", "payment_term_id"), "order-requests")
    inv = req.filter(F.col("outcome") == "invoiced")
    key = doc_key(F.lit("out_invoice"), F.col("order_name"), F.lit(0), F.lit(0))
    ol = lines.filter(F.col("product_id").isNotNull()).join(inv.select("order_name"), "order_name", "left_semi")
    # The totals and the stored lines both need them, so the orders' lines are picked out once.
    inv_lines = materialize(_lines_out(ol, F.col("product_qty"), key), "order-invoice-lines")
    totals = inv_lines.groupBy("order_name").agg(F.sum("untaxed").alias("_u"), F.sum("tax").alias("_t"))
    j = req.join(totals, "order_name", "left")
    created = F.col("outcome") == "invoiced"
    untaxed = F.coalesce(F.col("_u"), F.lit(0)).cast("decimal(28,2)")
    total = (untaxed + F.coalesce(F.col("_t"), F.lit(0))).cast("decimal(28,2)")
    outcomes = j.select("order_name", "outcome", F.when(created, F.col("uuid")).alias("uuid"),
                        F.when(created, F.to_date("fecha")).alias("invoice_date"),
                        F.when(created, untaxed).alias("amount_untaxed"),
                        F.when(created, total).alias("amount_total"),
                        F.when(created, F.col("payment_term_id")).alias("payment_term_id"))
    headers = (outcomes.filter(created).join(_invoice_header(scoped).drop("payment_term_id"), "order_name")
               .select(key.alias("doc_key"), "*", F.lit("out_invoice").alias("move_type"), F.col("order_name").alias("invoice_origin"),
                       F.lit(POLICY.default_journal_id).alias("journal_id"), F.col("uuid").alias("l10n_mx_edi_cfdi_uuid")))
    return InvoiceRun(outcomes, headers, inv_lines)


# ---------------------------------------------------------------- per SKU

def invoice_per_sku(orders: DataFrame, lines: DataFrame, products: DataFrame | None = None,
                    word: str | None = None) -> InvoiceRun:
    """One invoice per (order, product) of each billable order, lines at product_qty.

    Orders that are not done, or already invoiced, give one row per product
    with that outcome and no invoice.
    """
    o = orders if word is None else scoped_orders(orders, word)
    o = o.select(F.col("name").alias("order_name"), "state", "invoice_count")
    ol = lines.filter(F.col("product_id").isNotNull()).join(o, "order_name")
    outcome = (F.when(F.col("state") != "done", "wrong_state")
               .when(F.col("invoice_count") >= 1, "already_invoiced").otherwise("invoiced"))
    key = doc_key(F.lit("out_invoice_sku"), F.col("order_name"), F.col("product_id"), F.lit(0))
    inv_lines = _lines_out(ol, F.col("product_qty"), key).join(
        ol.select(F.col("id").alias("_lid"), outcome.alias("outcome"), F.col("product_qty").alias("_q")),
        F.col("sale_line_ids")[0] == F.col("_lid")).drop("_lid")
    agg = inv_lines.groupBy("doc_key", "order_name", "product_id", "outcome").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_q").cast("decimal(28,4)").alias("quantity"),
        F.sum("untaxed").cast("decimal(28,2)").alias("_u"), F.sum("tax").cast("decimal(28,2)").alias("_t"))
    if products is not None:
        agg = agg.join(products.select(F.col("id").alias("product_id"), "default_code"), "product_id", "left")
    else:
        agg = agg.withColumn("default_code", F.lit(None).cast("string"))
    created = F.col("outcome") == "invoiced"
    outcomes = agg.select(
        "order_name", "product_id", "default_code", "outcome", "n_lines", "quantity",
        F.when(created, F.col("_u")).alias("amount_untaxed"),
        F.when(created, (F.col("_u") + F.col("_t")).cast("decimal(28,2)")).alias("amount_total"), "doc_key")
    headers = (outcomes.filter(created).join(_invoice_header(orders), "order_name"))
    lines_created = inv_lines.filter(created).drop("outcome", "_q")
    return InvoiceRun(outcomes.drop("doc_key"), headers, lines_created)


def bill_orders_per_sku(orders: DataFrame, lines: DataFrame) -> InvoiceRun:
    """Every order as a request: one invoice per product of a billable order, one outcome row for any other.

    Lines belong to the order whose id they carry.
    """
    guard = order_guard(orders)
    requests = orders.select(F.col("id").alias("order_id"), F.col("name").alias("order_name"), guard.alias("_guard"))
    key = doc_key(F.lit("out_invoice_sku"), F.col("order_id"), F.col("product_id"), F.lit(0))
    eligible = requests.filter(F.col("_guard") == "eligible").select("order_id")
    billed = lines.filter(F.col("product_id").isNotNull()).join(eligible, "order_id", "left_semi")
    inv_lines = _lines_out(billed, F.col("product_qty"), key, "order_id")
    skus = inv_lines.groupBy("order_id", "product_id").agg(
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"), F.sum("untaxed").cast("decimal(28,2)").alias("amount_untaxed"),
        F.sum(F.col("untaxed") + F.col("tax")).cast("decimal(28,2)").alias("amount_total"))
    outcome = (F.when(F.col("_guard") != "eligible", F.col("_guard")).when(F.col("product_id").isNull(), "no_product")
               .otherwise("invoiced"))
    outcomes = requests.join(skus, "order_id", "left").select(
        "order_id", "product_id", "order_name", outcome.alias("outcome"), "quantity", "amount_untaxed", "amount_total")
    headers = outcomes.filter(F.col("outcome") == "invoiced").drop("outcome").join(
        _invoice_header(orders).drop("order_name"), "order_id").select(key.alias("doc_key"), "*", F.lit("draft").alias("state"))
    return InvoiceRun(outcomes, headers, inv_lines)


# ---------------------------------------------------------------- global

def invoice_global(keys: DataFrame, orders: DataFrame, lines: DataFrame, sheet: str = "global_invoice",
                   run_date: dt.date = RUN_DATE) -> InvoiceRun:
    """Every eligible order of a work list billed in one draft global invoice to the public.

    keys holds distinct so_name values. The origin text lists the included names
    sorted and joined by ', '. The invoice is identified by its sheet, run date and
    orders, so a later list of the same day gets an invoice of its own.
    """
    checked = invoice_eligibility(keys, orders)
    checked = checked.withColumn("outcome", F.when(F.col("outcome") == "eligible", "included")
                                 .otherwise(F.col("outcome")))
    included = checked.filter(F.col("outcome") == "included").select(F.col("so_name").alias("order_name"))
    included = materialize(included, "global-orders")
    members = included.agg(F.count("*"), F.bit_xor(F.xxhash64("order_name"))).first()
    key = doc_key(F.lit("out_invoice_global"), F.lit(sheet), F.lit(run_date), F.lit(f"{members[0]}-{members[1]}"))
    ol = lines.filter(F.col("product_id").isNotNull()).join(included, "order_name")
    inv_lines = _lines_out(ol, F.col("qty_delivered"), key)
    totals = inv_lines.groupBy("order_name").agg(F.sum("untaxed").alias("_u"), F.sum("tax").alias("_t"))
    j = checked.join(totals, checked.so_name == totals.order_name, "left")
    inc = F.col("outcome") == "included"
    untaxed = F.coalesce(F.col("_u"), F.lit(0)).cast("decimal(28,2)")
    outcomes = j.select("so_name", "outcome", F.when(inc, untaxed).alias("untaxed"),
                        F.when(inc, (untaxed + F.coalesce(F.col("_t"), F.lit(0))).cast("decimal(28,2)"))
                        .alias("total"))
    # Names are joined within each range of the order first, then the few range texts one after another.
    ranges = (included.repartitionByRange("order_name").groupBy(F.spark_partition_id().alias("_range"))
              .agg(F.min("order_name").alias("_first"), F.count(F.lit(1)).alias("_n"),
                   F.array_join(F.array_sort(F.collect_list("order_name")), POLICY.origin_separator).alias("_names")))
    headers = (ranges.agg(F.array_sort(F.collect_list(F.struct("_first", "_names"))).alias("_parts"),
                          F.sum("_n").alias("n_orders")).filter("n_orders > 0")
               .select(key.alias("doc_key"), F.array_join("_parts._names", POLICY.origin_separator).alias("invoice_origin"),
                       "n_orders", F.lit(run_date).alias("invoice_date"),
                       F.lit("out_invoice").alias("move_type"), F.lit("draft").alias("state"),
                       F.lit(POLICY.public_partner_id).cast("bigint").alias("partner_id"),
                       F.lit(POLICY.public_name).alias("invoice_partner_display_name")))
    return InvoiceRun(outcomes, headers, inv_lines, included.select(key.alias("doc_key"), "order_name"))


def invoice_months(orders: DataFrame, lines: DataFrame) -> InvoiceRun:
    """All given orders billed in one draft global invoice per month and channel, lines at qty_delivered.

    Channels compare without case and outer spaces; orders without one share an invoice.
    An invoice is identified by its month, channel and orders. Outcomes describe each invoice.
    """
    o = orders.select(F.col("id").alias("order_id"), F.col("name").alias("order_name"), F.to_date(F.date_trunc("month", "date_order")).alias("month"),
                      F.lower(F.trim("channel")).alias("channel"))
    members = o.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("n_orders"), F.bit_xor(F.xxhash64("order_id")).alias("_members"))
    groups = members.select("month", F.col("channel").alias("_channel"), "n_orders", doc_key(
        F.lit("out_invoice_month"), F.col("month"), F.coalesce(F.concat(F.lit("of "), "channel"), F.lit("none")),
        F.col("n_orders"), F.col("_members")).alias("doc_key"))
    o = materialize(o.join(groups.withColumnRenamed("month", "_month"), (F.col("month") == F.col("_month")) & F.col("channel").eqNullSafe(F.col("_channel")))
                    .drop("_month", "_channel"), "left-over-orders")
    billed = lines.filter(F.col("product_id").isNotNull()).drop("order_name").join(o.select("order_id", "order_name", "doc_key"), "order_id")
    inv_lines = _lines_out(billed, F.col("qty_delivered"), F.col("doc_key"))
    sums = inv_lines.groupBy("doc_key").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("untaxed").alias("_u"), F.sum("tax").alias("_t"))
    untaxed = F.coalesce("_u", F.lit(0)).cast("decimal(28,2)")
    described = o.select("doc_key", "month", "channel", "n_orders").distinct().join(sums, "doc_key", "left").select(
        "doc_key", "month", "channel", "n_orders", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"), untaxed.alias("amount_untaxed"),
        (untaxed + F.coalesce("_t", F.lit(0))).cast("decimal(28,2)").alias("amount_total"))
    # Names are joined within ranges of their order first, then the few range texts of each invoice.
    parts = (o.repartitionByRange("doc_key", "order_name").groupBy("doc_key", F.spark_partition_id().alias("_range"))
             .agg(F.struct(F.min("order_name"), F.array_join(F.array_sort(F.collect_list("order_name")), POLICY.origin_separator).alias("names")).alias("_part")))
    origins = parts.groupBy("doc_key").agg(F.array_join(F.transform(F.array_sort(F.collect_list("_part")), lambda p: p["names"]),
                                                        POLICY.origin_separator).alias("invoice_origin"))
    headers = described.join(origins, "doc_key").select(
        "doc_key", "month", "channel", "invoice_origin", "n_orders", "amount_untaxed", "amount_total", F.lit("out_invoice").alias("move_type"),
        F.lit("draft").alias("state"), F.lit(POLICY.public_partner_id).cast("bigint").alias("partner_id"))
    return InvoiceRun(described.drop("doc_key"), headers, inv_lines, o.select("doc_key", "order_name"))


# ---------------------------------------------------------------- stamping

def stamped(invoices: DataFrame, files: DataFrame) -> DataFrame:
    """Invoices with a fiscal uuid become posted and sent where their fiscal file exists; the others stay drafts.

    A file belongs to a UUID when its last path part is the upper-cased UUID plus '.xml'.
    The earliest modification_time, then smallest path, wins. No file content is read here.
    """
    inv = invoices.withColumn("narration", norm_uuid("uuid")).withColumn("_file", F.concat("narration", F.lit(".xml")))
    best = (files.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("_file"), "modification_time", "path", "length")
            .groupBy("_file").agg(F.min(F.struct("modification_time", "path", "length")).alias("_best")))
    ok = F.col("_best").isNotNull()
    return (inv.join(best, "_file", "left")
            .withColumns({"attachment_name": F.when(ok, F.col("_file")), "attachment_path": F.col("_best.path"),
                          "attachment_length": F.col("_best.length"),
                          "edi_format_id": F.when(ok, F.lit(POLICY.edi_format_id).cast("bigint")),
                          "edi_state": F.when(ok, "sent"), "state": F.when(ok, "posted").otherwise("draft")})
            .drop("_file", "_best"))


def attachments(invoices: DataFrame, files: DataFrame, *more: str) -> DataFrame:
    """The content of the stamped invoices' files: doc_key, name, content, and the invoice columns named in `more`."""
    return (invoices.filter("attachment_path is not null")
            .select("doc_key", F.col("attachment_name").alias("name"), F.col("attachment_path").alias("path"), *more)
            .join(files.select("path", "content"), "path").select("doc_key", "name", "content", *more))


def stamp_invoices(invoiced: DataFrame, files: DataFrame) -> DataFrame:
    """The fiscal file and status of each invoiced unit, with the file's content."""
    inv = stamped(invoiced.select("order_name", "unit_no", "uuid", "invoice_date"), files)
    # Files are reduced to the chosen ones before they meet the invoices without any.
    content = files.select(F.col("path").alias("attachment_path"), "content").join(
        inv.select("attachment_path").filter("attachment_path is not null"), "attachment_path", "left_semi")
    return inv.join(content, "attachment_path", "left").select(
        "order_name", "unit_no", "uuid", F.when(F.col("attachment_path").isNotNull(), "stamped").otherwise("no_file").alias("outcome"),
        "attachment_name", "attachment_length", "content", "edi_format_id", "edi_state", "state", "narration",
        F.lit(POLICY.immediate_term_id).cast("bigint").alias("payment_term_id"), "invoice_date")
