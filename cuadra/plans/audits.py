"""Audit reports over documents and refunds: reused UUIDs, over-credited invoices, unmatched
refunds, refunds reached through global fiscal documents, unbilled orders, run counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.amounts import line_untaxed
from cuadra.functions.predicates import contains_word
from cuadra.functions.text import first_int, int_list, norm_uuid, origin_items
from cuadra.operators.links import public_moves, without_credit_note
from cuadra.plans.credit_notes import RULES, CreditInputs, candidate_orders, payment_refunds, settlement_order_refunds
from cuadra.policy import POLICY


def reused_fiscal_uuids(moves: DataFrame) -> DataFrame:
    """Fiscal UUIDs (trimmed, upper-cased) carried by two or more moves."""
    u = norm_uuid("l10n_mx_edi_cfdi_uuid")
    return (moves.select(u.alias("uuid"), "id").filter(F.col("uuid").isNotNull() & (F.col("uuid") != ""))
            .groupBy("uuid").agg(F.count(F.lit(1)).alias("n_moves"), F.array_sort(F.collect_list("id")).alias("move_ids"))
            .filter(F.col("n_moves") >= 2))


def reconcile_fiscal_docs(docs: DataFrame, moves: DataFrame, tol=POLICY.tolerance) -> DataFrame:
    """Issued fiscal documents against posted invoices and credit notes, one row per UUID of either side."""
    issued = (docs.select(norm_uuid("uuid").alias("uuid"), "total", "estatus").filter("uuid <> ''").groupBy("uuid")
              .agg(F.max("total").alias("issued_total"),
                   F.coalesce(F.max(F.col("estatus") == "Cancelado"), F.lit(False)).alias("_cancelled")))
    booked = (moves.filter(F.col("move_type").isin("out_invoice", "out_refund") & (F.col("state") == "posted"))
              .select(norm_uuid("l10n_mx_edi_cfdi_uuid").alias("uuid"), "amount_total").filter("uuid <> ''").groupBy("uuid")
              .agg(F.sum("amount_total").cast("decimal(28,2)").alias("booked_total"), F.count(F.lit(1)).alias("_n")))
    n = F.coalesce("_n", F.lit(0))
    status = (F.when(F.col("_cancelled").isNull(), "not_issued").when(F.col("_cancelled") & (n > 0), "cancelled_but_booked")
              .when(F.col("_cancelled"), "ok").when(n == 0, "not_booked")
              .when(F.abs(F.col("issued_total") - F.col("booked_total")) > F.lit(tol), "amount_differs").otherwise("ok"))
    return issued.join(booked, "uuid", "full").select("uuid", status.alias("status"), "issued_total", "booked_total",
                                                      n.alias("n_moves"))


def over_credited_invoices(moves: DataFrame, tol=1) -> DataFrame:
    """Invoices whose live credit notes add up to more than the invoice plus the tolerance."""
    notes = moves.filter((F.col("move_type") == "out_refund") & (F.col("state") != "cancel")
                         & F.col("reversed_entry_id").isNotNull())
    credited = notes.groupBy("reversed_entry_id").agg(F.sum("amount_total").alias("credited"),
                                                      F.count(F.lit(1)).alias("n_notes"))
    inv = moves.select(F.col("id").alias("invoice_id"), F.col("amount_total").alias("invoice_total"))
    return (credited.join(inv, credited.reversed_entry_id == inv.invoice_id)
            .filter(F.col("credited") > F.col("invoice_total") + F.lit(tol))
            .select("invoice_id", "invoice_total", F.col("credited").cast("decimal(28,2)"), "n_notes"))


def unmatched_refunds(ins: CreditInputs) -> DataFrame:
    """Refunded orders that no reconciliation rule makes a candidate."""
    pay = payment_refunds(ins).select("order_name", F.col("R").alias("refunded"), F.lit(0).alias("_src"))
    sett = settlement_order_refunds(ins).select("order_name", F.col("R").alias("refunded"), F.lit(1).alias("_src"))
    refunded = (pay.unionByName(sett).groupBy("order_name")
                .agg(F.min(F.struct("_src", "refunded")).alias("b"))
                .select("order_name", F.when(F.col("b._src") == 0, "payments").otherwise("settlements")
                        .alias("source"), F.col("b.refunded").alias("refunded")))
    cands = None
    for rule in RULES:
        c = candidate_orders(rule, ins)
        cands = c if cands is None else cands.unionByName(c)
    unmatched = refunded.join(cands, "order_name", "left_anti")
    o = ins.orders.select(F.col("name").alias("order_name"), F.col("amount_total").alias("order_total"))
    return unmatched.join(o, "order_name").select("order_name", "source", "refunded", "order_total")


def credit_refunds_by_fiscal_uuid(docs: DataFrame, moves: DataFrame, orders: DataFrame,
                                  payments: DataFrame) -> DataFrame:
    """Refunded orders reached from public global fiscal documents by UUID, no amount test."""
    d = docs.filter(F.col("serie") == "PGA").select(norm_uuid("uuid").alias("uuid")).distinct()
    pm = public_moves(moves).select(F.col("id").alias("move_id"), norm_uuid("l10n_mx_edi_cfdi_uuid").alias("_u"))
    dm = d.join(pm, d.uuid == pm._u).drop("_u")
    o = orders.select(F.col("name").alias("order_name"), first_int("invoice_ids").alias("_fid"),
                      "channel_order_id")
    dmo = dm.join(o, dm.move_id == o._fid).drop("_fid")
    pay = payments.groupBy("order_id").agg(F.sum("refunded_amt").cast("decimal(28,2)").alias("refunded"),
                                           F.sum("paid_amt").cast("decimal(28,2)").alias("paid"))
    j = dmo.join(pay, dmo.channel_order_id == pay.order_id).filter(F.col("refunded") > 0)
    return without_credit_note(j, moves).select("order_name", "move_id", "uuid", "refunded", "paid")


def unbilled_orders(orders: DataFrame, docs: DataFrame, month: str = "2023-11",
                    word: str = "mercado libre") -> DataFrame:
    """A month's orders of a channel with no global (PGA) fiscal document of that month."""
    y, m = (int(x) for x in month.split("-"))
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    in_month = lambda c: (F.col(c) >= F.lit(start).cast("timestamp_ntz")) & (F.col(c) < F.lit(end).cast("timestamp_ntz"))
    o = orders.filter(in_month("date_order") & contains_word("team_name", word)).select(
        "name", "channel_order_id", "date_order")
    billed = docs.filter((F.col("serie") == "PGA") & in_month("fecha")).select(F.col("folio").alias("_folio"))
    return o.join(billed, o.channel_order_id == billed._folio, "left_anti")


def document_links(orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Invoices and credit notes of each order by the documents' origins and by the order's own list, and where these disagree."""
    names = orders.select(F.col("name").alias("order_name"))
    named = (moves.filter(F.col("move_type").isin("out_invoice", "out_refund")).select(F.explode(origin_items("invoice_origin")).alias("order_name"),
                                                                                      F.col("id").alias("move_id"))
             .distinct().join(names, "order_name", "left_semi").withColumn("named", F.lit(True)))
    listed = (orders.select(F.col("name").alias("order_name"), F.explode(int_list("invoice_ids")).alias("move_id")).filter("move_id is not null")
              .distinct().withColumn("listed", F.lit(True)))
    known = moves.select(F.col("id").alias("_id"), "move_type", "state")
    status = (F.when(F.col("named") & F.col("listed"), "linked").when(F.col("named"), "not_listed")
              .when(F.col("_id").isNotNull(), "not_named").otherwise("missing"))
    return (named.join(listed, ["order_name", "move_id"], "full_outer").join(known, F.col("move_id") == F.col("_id"), "left")
            .select("order_name", "move_id", status.alias("status"), "move_type", "state"))


def marketplace_collections(orders: DataFrame, payments: DataFrame, items: DataFrame, settlements: DataFrame) -> DataFrame:
    """What the marketplaces paid for each sale order beside what was sold. Repeated report rows count once."""
    channel = F.lower("channel")
    sold = (orders.filter(F.col("state").isin("sale", "done")).select(
        "id", F.col("name").alias("order_name"), "amount_total", "channel_order_id", "yuju_pack_id",
        F.when(channel.contains("mercado libre"), "paid").when(channel.contains("amazon"), "settled").alias("source")).filter("source is not null"))
    in_packs = items.filter("pack_id not in ('', 'None')").select(F.col("pack_id").alias("yuju_pack_id"), "order_id").distinct()
    keys = (sold.select("id", "source", F.col("channel_order_id").alias("order_id"))
            .union(sold.filter("source = 'paid'").join(in_packs, "yuju_pack_id").select("id", "source", "order_id")).distinct())
    paid = payments.distinct().groupBy("order_id").agg(F.sum("paid_amt").alias("collected"), F.sum("shipping_amt").alias("shipping"))
    settled = (settlements.filter("tipo = 'Pedido'").distinct().groupBy("order_id")
               .agg(F.sum(F.col("total") - F.col("tarifas_de_amazon")).alias("collected"), F.lit(0).cast("decimal(18,2)").alias("shipping")))
    received = paid.withColumn("source", F.lit("paid")).unionByName(settled.withColumn("source", F.lit("settled")))
    sums = keys.join(received, ["source", "order_id"]).groupBy("id").agg(F.sum("collected").alias("_c"), F.sum("shipping").alias("_s"))
    total = F.col("amount_total")
    status = (F.when(F.col("_c").isNull(), "uncollected").when((F.abs(F.col("_c") - total) <= 1) | (F.abs(F.col("_c") - F.col("_s") - total) <= 1), "balanced")
              .when(F.col("_c") < total, "short").otherwise("excess"))
    return sold.join(sums, "id", "left").select("order_name", status.alias("status"), total.alias("order_total"), *[
        F.coalesce(c, F.lit(0)).cast("decimal(28,2)").alias(name) for c, name in (("_c", "collected"), ("_s", "shipping"))])


def billing_gaps(orders: DataFrame, lines: DataFrame, moves: DataFrame, move_lines: DataFrame) -> DataFrame:
    """Lines of completed orders whose invoiced quantity differs from the delivered one, and what the gap is worth.

    Only live customer invoices count; a refund doesn't undo a delivery.
    """
    live = moves.filter((F.col("move_type") == "out_invoice") & (F.col("state") != "cancel")).select(F.col("id").alias("move_id"))
    invoiced = (move_lines.filter(~F.col("exclude_from_invoice_tab")).join(live, "move_id", "left_semi")
                .select(F.explode(F.array_distinct("sale_line_ids")).alias("id"), "quantity")
                .groupBy("id").agg(F.sum("quantity").alias("invoiced")))
    done = orders.filter(F.col("state") == "done").select(F.col("id").alias("order_id"))
    gap = F.col("delivered") - F.col("invoiced")
    worth = line_untaxed(F.col("gap"), F.col("price_unit"), F.col("discount"))
    return (lines.filter(F.col("product_id").isNotNull()).join(done, "order_id", "left_semi").join(invoiced, "id", "left")
            .select(F.col("id").alias("line_id"), "order_name", "price_unit", "discount", F.col("qty_delivered").alias("delivered"),
                    F.coalesce("invoiced", F.lit(0)).cast("decimal(28,4)").alias("invoiced"))
            .withColumn("gap", gap.cast("decimal(28,4)")).filter("gap <> 0")
            .select("line_id", "order_name", F.when(F.col("gap") > 0, "unbilled").otherwise("overbilled").alias("status"),
                    "delivered", "invoiced", "gap", worth.cast("decimal(28,2)").alias("amount")))


def refund_credit_balance(orders: DataFrame, moves: DataFrame, order_refunds: DataFrame, settled: DataFrame,
                          tol=POLICY.tolerance) -> DataFrame:
    """Orders with a marketplace refund or a live credit note, and whether the two agree.

    order_refunds has order_name and refunded; settled, used where that has no row, has order_id and refunded.
    """
    notes = (moves.filter((F.col("move_type") == "out_refund") & (F.col("state") != "cancel")).groupBy("invoice_origin")
             .agg(F.sum("amount_total").alias("credited"), F.count(F.lit(1)).alias("n_notes")))
    direct = order_refunds.select(F.col("order_name").alias("name"), F.col("refunded").alias("_direct"), F.lit(True).alias("_has"))
    other = settled.select(F.col("order_id").alias("channel_order_id"), F.col("refunded").alias("_settled"))
    gap = F.col("refunded") - F.col("credited")
    status = (F.when(F.col("n_notes") == 0, "uncredited").when(F.col("refunded").isNull(), "unrefunded")
              .when(gap > F.lit(tol), "under_credited").when(-gap > F.lit(tol), "over_credited").otherwise("balanced"))
    return (orders.select("name", "channel_order_id").join(direct, "name", "left").join(other, "channel_order_id", "left")
            .join(notes, F.col("name") == F.col("invoice_origin"), "left")
            .select(F.col("name").alias("order_name"),
                    F.when(F.col("_has"), F.col("_direct")).otherwise(F.col("_settled")).cast("decimal(28,2)").alias("refunded"),
                    F.coalesce("credited", F.lit(0)).cast("decimal(28,2)").alias("credited"),
                    F.coalesce("n_notes", F.lit(0)).alias("n_notes"))
            .filter("refunded is not null or n_notes > 0")
            .select("order_name", status.alias("status"), "refunded", "credited", "n_notes"))
