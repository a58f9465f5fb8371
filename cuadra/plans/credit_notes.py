"""Refunds to credit notes: the eight reconciliation rules, the recheck, and the drafted notes.

Every refunded order is paired once with the moves that may have billed it:

* origin pairs: moves whose origin text is exactly the order's name
  (individual invoices, and anything else that names the order);
* global pairs: the public invoice named first in the order's id text.

Both pair tables carry the refund (R), its net of shipping (N), the order
total (O), the invoice total (I), the invoice header, and the recheck flags
(is the order an item of the invoice's origin; does a live refund name the
order). They are built once, and every rule is a filter over one of them:

| rule | pairs | source | amount test |
|---|---|---|---|
| full_individual_payments | origin | payments | R or N near I |
| full_global_payments | global | payments | R and N far from I; R or N near O |
| full_individual_settlements | origin | settlements | R near I |
| full_global_settlements | global | settlements | R far from I, near O |
| partial_individual_payments | origin, not public | payments | O-R > 1, O-N > 1, I near O; whole SKU units |
| partial_global_payments | global | payments | O-R > 1, O-N > 1, I far from O; whole SKU units |
| partial_individual_settlements | origin | settlements | O-R > 1, I near O; one product, whole units |
| partial_global_settlements | global | settlements | O-R > 1, I far from O; one product, whole units |

A rule returns a `CreditRun`: outcome rows, note headers and lines to store, and
a one-row-per-order summary the daily run uses to give each order one action.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.functions.amounts import gross_line, line_tax, line_untaxed
from cuadra.functions.predicates import far, has_tax, near, whole_units
from cuadra.functions.text import doc_key, first_int
from cuadra.operators.links import (credit_note_origins, flag_origin_membership, live_refund_origins,
                                    public_moves, without_credit_note)
from cuadra.operators.prices import first_line_price, single_product_orders, sku_unit_prices
from cuadra.operators.refunds import marketplace_refunds, refunds_by_sku, settlement_refunds
from cuadra.policy import DEFAULT_PERIOD, POLICY, RUN_DATE, Period
from cuadra.sources.shared import materialize, materialize_union
from cuadra.sources.tables import Tables

FULL_RULES = ("credit_full_individual_payments", "credit_full_global_payments",
              "credit_full_individual_settlements", "credit_full_global_settlements")
PARTIAL_RULES = ("credit_partial_individual_payments", "credit_partial_global_payments",
                 "credit_partial_individual_settlements", "credit_partial_global_settlements")
# Priority of the rules in a daily run: an order found by several takes the first.
RULES = FULL_RULES + PARTIAL_RULES

FULL_COLUMNS = ["order_name", "outcome", "invoice_id", "invoice_name", "refund_date", "note_date", "note_state",
                "ref", "payment_reference", "l10n_mx_edi_origin", "l10n_mx_edi_usage",
                "l10n_mx_edi_payment_method_id", "journal_id", "partner_id", "team_id", "amount_untaxed",
                "amount_total"]
PARTIAL_COLUMNS = ["order_name", "product_id", "outcome", "invoice_id", "invoice_name", "refunded", "quantity",
                   "price_unit", "note_date", "ref", "l10n_mx_edi_origin", "note_total"]
NOTE_COLUMNS = ["doc_key", "rule", "order_name", "invoice_id", "invoice_name", "move_type", "state", "note_date",
                "ref", "payment_reference", "l10n_mx_edi_origin", "l10n_mx_edi_usage",
                "l10n_mx_edi_payment_method_id", "journal_id", "partner_id", "team_id", "reversed_entry_id",
                "amount_untaxed", "amount_total", "run_date"]
NOTE_LINE_COLUMNS = ["doc_key", "sequence", "name", "product_id", "quantity", "price_unit", "discount", "tax_ids"]
# Columns of the paired invoice that travel with each pair.
HEADER = ["cand_move_id", "invoice_name", "invoice_uuid", "inv_journal_id", "inv_partner_id", "inv_team_id",
          "inv_untaxed", "inv_total"]
# What notes need of an order line.
LINE_FACTS = ["order_name", "id", "sequence", "name", "product_id", "product_qty", "product_uom_qty", "price_unit", "price_total", "tax_id"]
# Order facts that travel with each refund.
FACTS = ["O", "first_id", "order_team_id"]


@dataclass
class CreditRun:
    rule: str
    outcomes: DataFrame
    notes: DataFrame
    note_lines: DataFrame
    summary: DataFrame


@dataclass
class CreditInputs:
    orders: DataFrame
    moves: DataFrame
    lines: DataFrame
    products: DataFrame
    payments: DataFrame
    items: DataFrame
    settlements: DataFrame
    period: Period = DEFAULT_PERIOD
    run_date: dt.date = RUN_DATE
    # Write the shared intermediates (refund facts, pair tables, SKU matches) to the
    # shared folder once: they hold one row per refunded order, small next to the
    # inputs, and every rule reads them.
    persist: bool = True
    _memo: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, t: Tables, period: Period = DEFAULT_PERIOD, run_date: dt.date = RUN_DATE,
                    persist: bool = True):
        """Inputs of one run. Use persist=False for a single rule, which reads each intermediate once."""
        return cls(t.sale_orders, t.moves, t.order_lines, t.products, t.payments, t.order_items, t.settlements,
                   period, run_date, persist)

    def derived(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = self.keep(build(), key) if self.persist else build()
        return self._memo[key]

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """A rule's result, written once: its outcome rows, notes and lines all start from it."""
        return materialize(df, label.replace("_", "-"))

    def credit_note_origins(self) -> DataFrame:
        return self.derived("cn_origins", lambda: credit_note_origins(self.moves))

    def live_refund_origins(self) -> DataFrame:
        return self.derived("live_origins", lambda: live_refund_origins(self.moves))


# ---------------------------------------------------------------- refund facts and pairs

def _orders_with_facts(orders: DataFrame) -> DataFrame:
    return (orders.withColumn("O", F.col("amount_total")).withColumn("first_id", first_int("invoice_ids"))
            .withColumn("order_team_id", F.col("team_id")))


def payment_refunds(ins: CreditInputs) -> DataFrame:
    """order_name, R (refunded), N (net of shipping), refund_date and order facts, from payments."""
    def build():
        r = marketplace_refunds(_orders_with_facts(ins.orders), ins.payments, ins.items, ins.period, FACTS)
        return r.select("order_name", F.col("refunded").alias("R"), F.col("net").alias("N"),
                        F.to_date("last_refund").alias("refund_date"), *FACTS)
    return ins.derived("payment_refunds", build)


def settlement_order_refunds(ins: CreditInputs) -> DataFrame:
    """order_name, R, N (always NULL), refund_date and order facts, from settlement reports."""
    def build():
        s = settlement_refunds(ins.settlements, ins.period)
        o = _orders_with_facts(ins.orders).select(F.col("name").alias("order_name"), "channel_order_id", *FACTS)
        return (o.join(s, o.channel_order_id == s.order_id)
                .select("order_name", F.col("refunded").alias("R"),
                        F.lit(None).cast("decimal(28,2)").alias("N"), "refund_date", *FACTS))
    return ins.derived("settlement_refunds", build)


def refund_facts(ins: CreditInputs) -> DataFrame:
    """Refunded orders of both sources that no credit-note-named move names yet."""
    def build():
        pay = payment_refunds(ins).withColumn("source", F.lit("payments"))
        sett = settlement_order_refunds(ins).withColumn("source", F.lit("settlements"))
        return without_credit_note(pay.unionByName(sett), ins.moves, origins=ins.credit_note_origins())
    return ins.derived("refund_facts", build)


def refunded_lines(ins: CreditInputs) -> DataFrame:
    """Order lines of the refunded orders, the only ones that notes need; a single rule reads all lines once instead."""
    def build():
        return ins.lines.select(LINE_FACTS).join(refund_facts(ins).select("order_name"), "order_name", "left_semi")
    return ins.derived("refunded_lines", build) if ins.persist else ins.lines


def _header(m: DataFrame) -> list[Column]:
    return [m["id"].alias("cand_move_id"), m["name"].alias("invoice_name"),
            m["l10n_mx_edi_cfdi_uuid"].alias("invoice_uuid"), m["journal_id"].alias("inv_journal_id"),
            m["partner_id"].alias("inv_partner_id"), m["team_id"].alias("inv_team_id"),
            m["amount_untaxed"].alias("inv_untaxed"), m["amount_total"].alias("inv_total")]


def _with_live(pairs: DataFrame, ins: CreditInputs) -> DataFrame:
    live = ins.live_refund_origins().withColumn("_live", F.lit(True))
    return (pairs.join(live, pairs.order_name == live.rf_origin, "left")
            .withColumn("live", F.coalesce(F.col("_live"), F.lit(False))).drop("rf_origin", "_live"))


def origin_pairs(ins: CreditInputs) -> DataFrame:
    """Refunded orders x moves whose origin is exactly the order's name."""
    def build():
        m = ins.moves.filter(F.col("invoice_origin").isNotNull())
        m = m.select(F.col("invoice_origin").alias("_origin"), "invoice_partner_display_name", "move_type",
                     F.col("state").alias("move_state"), *_header(m))
        f = refund_facts(ins)
        pairs = f.join(m, f.order_name == m._origin).drop("_origin").withColumn("in_origin", F.lit(True))
        return _with_live(pairs, ins)
    return ins.derived("origin_pairs", build)


def global_pairs(ins: CreditInputs) -> DataFrame:
    """Refunded orders x the public invoice named first in their id text, with origin membership."""
    def build():
        pm = public_moves(ins.moves)
        pm = pm.select("invoice_partner_display_name", *_header(pm))
        f = refund_facts(ins).filter(F.col("first_id").isNotNull())
        pairs = f.join(pm, f.first_id == pm.cand_move_id)
        pairs = flag_origin_membership(pairs, ins.moves, "cand_move_id", "order_name", "in_origin")
        return _with_live(pairs, ins)
    return ins.derived("global_pairs", build)


# ---------------------------------------------------------------- candidates

def full_candidates(rule: str, ins: CreditInputs, tol=POLICY.tolerance) -> DataFrame:
    """Candidate pairs of a full-refund rule, with the pair's invoice header and flags."""
    R, N, I, O = F.col("R"), F.col("N"), F.col("inv_total"), F.col("O")
    if rule == "credit_full_individual_payments":
        return origin_pairs(ins).filter((F.col("source") == "payments") & (near(R, I, tol) | near(N, I, tol)))
    if rule == "credit_full_individual_settlements":
        return origin_pairs(ins).filter((F.col("source") == "settlements") & near(R, I, tol))
    if rule == "credit_full_global_payments":
        return global_pairs(ins).filter((F.col("source") == "payments") & far(R, I, tol) & far(N, I, tol)
                                        & (near(R, O, tol) | near(N, O, tol)))
    if rule == "credit_full_global_settlements":
        return global_pairs(ins).filter((F.col("source") == "settlements") & far(R, I, tol) & near(R, O, tol))
    raise ValueError(rule)


def partial_pairs(rule: str, ins: CreditInputs, tol=POLICY.tolerance) -> DataFrame:
    """Per order, the lowest qualifying invoice of a partial rule (header and flags kept)."""
    R, N, I, O = F.col("R"), F.col("N"), F.col("inv_total"), F.col("O")
    payments = rule.endswith("_payments")
    src = F.col("source") == ("payments" if payments else "settlements")
    gap_ok = (O - R > tol) & ((O - N > tol) if payments else F.lit(True))
    if "_individual_" in rule:
        c = origin_pairs(ins).filter(src & gap_ok & near(I, O, tol))
        if payments:
            c = c.filter(F.col("invoice_partner_display_name") != POLICY.public_name)
    else:
        c = global_pairs(ins).filter(src & gap_ok & far(I, O, tol))
    first = F.min(F.struct(*HEADER, "in_origin", "live"))
    return c.groupBy("order_name").agg(first.alias("_m"), F.max("R").alias("R")).select("order_name", "R", "_m.*")


def partial_candidates(rule: str, ins: CreditInputs, tol=POLICY.tolerance,
                       per_unit_price: bool = True, priced: bool = True) -> DataFrame:
    """Rows per (order, refunded product) of a partial rule: refunded, quantity, price_unit.

    priced=False skips the unit price, for callers that only need which orders qualify.
    """
    per_order = partial_pairs(rule, ins, tol)
    if rule.endswith("_payments"):
        m = (refund_sku_matches(ins).filter(F.col("whole_units"))
             .select("order_name", "product_id", F.col("refunded").alias("_sku_refunded"),
                     F.col("qty_refunded").alias("quantity")))
        rows = (per_order.drop("R").join(m, "order_name")
                .withColumnRenamed("_sku_refunded", "refunded"))
    else:
        lines = refunded_lines(ins).join(per_order.select("order_name"), "order_name", "left_semi")
        sp = single_product_orders(lines)
        qty = F.round(F.col("R").cast("double") / F.col("unit_price"), 2)
        rows = (per_order.join(sp, "order_name")
                .withColumn("quantity", F.when(F.col("unit_price") != 0, qty).cast("decimal(20,2)"))
                .filter(whole_units(F.col("quantity")))
                .withColumnRenamed("R", "refunded").drop("unit_price", "product_qty"))
    if not priced:
        return rows
    if rule == "credit_partial_individual_payments":
        if per_unit_price:
            price = F.round(F.col("refunded").cast("decimal(20,2)")
                            / (F.col("quantity") * F.lit(POLICY.vat_factor)).cast("decimal(10,4)"), 6)
        else:
            price = F.round(F.col("refunded").cast("decimal(20,2)") / F.lit(POLICY.vat_factor), 6)
        rows = rows.withColumn("price_unit", price.cast("decimal(18,6)"))
    else:
        lines = refunded_lines(ins).join(rows.select("order_name"), "order_name", "left_semi")
        fp = first_line_price(lines)
        rows = (rows.join(fp, ["order_name", "product_id"], "left")
                .withColumn("price_unit", F.col("line_price_unit").cast("decimal(18,6)")).drop("line_price_unit"))
    return (rows.withColumn("refunded", F.col("refunded").cast("decimal(28,2)"))
            .withColumn("quantity", F.col("quantity").cast("decimal(20,2)")))


def refund_sku_matches(ins: CreditInputs) -> DataFrame:
    """SKU refunds of each refunded order matched to its product, with the refunded quantity.

    Order-level SKU rows win over pack-level rows for the whole order.
    """
    return ins.derived("sku_matches", lambda: _refund_sku_matches(ins))


def _refund_sku_matches(ins: CreditInputs) -> DataFrame:
    sku = refunds_by_sku(ins.payments, ins.items, ins.period).select("level", "ref_key", "sku_id", "refunded")
    keys = F.array(F.struct(F.lit("order").alias("level"), F.col("channel_order_id").alias("ref_key")),
                   F.struct(F.lit("pack").alias("level"), F.col("yuju_pack_id").alias("ref_key")))
    o = ins.orders.select(F.col("name").alias("order_name"), F.inline(keys))
    winner = F.min("level").over(Window.partitionBy("order_name"))  # "order" sorts before "pack"
    refunds = (o.join(sku, ["level", "ref_key"]).withColumn("_winner", winner)
               .filter(F.col("level") == F.col("_winner")).select("order_name", "sku_id", "refunded"))
    refunded_lines = ins.lines.join(refunds.select("order_name"), "order_name", "left_semi")
    prices = sku_unit_prices(refunded_lines, ins.products)
    j = refunds.join(prices, (refunds.order_name == prices.order_name) & (refunds.sku_id == prices.default_code))
    qty = F.round(F.try_divide(F.col("refunded"), F.when(F.col("unit_price") != 0, F.col("unit_price"))), 2)
    return j.select(refunds.order_name, "product_id", "sku_id", "refunded", "unit_price",
                    qty.cast("decimal(20,2)").alias("qty_refunded"),
                    F.coalesce(whole_units(qty), F.lit(False)).alias("whole_units"))


# ---------------------------------------------------------------- recheck

def _outcome(exists: Column, in_origin: Column, live: Column, ok: str = "created") -> Column:
    return (F.when(~exists, "no_invoice").when(~in_origin, "not_in_origin")
            .when(live, "has_credit_note").otherwise(ok))


def credit_eligibility(candidates: DataFrame, moves: DataFrame, live_origins: DataFrame | None = None) -> DataFrame:
    """Recheck (order_name, move_id) candidates against the current moves; first match wins.

    no_invoice: the move is gone; not_in_origin: the order is not an item of its
    origin; has_credit_note: a live refund names the order; else eligible.
    """
    m = moves.select(F.col("id").alias("_mid"))
    c = candidates.join(m, candidates.move_id == m._mid, "left").withColumn("_exists", F.col("_mid").isNotNull())
    c = flag_origin_membership(c.drop("_mid"), moves, "move_id", "order_name", "_in_origin")
    live = (live_origins if live_origins is not None else live_refund_origins(moves)).withColumn("_live", F.lit(True))
    c = c.join(live, c.order_name == live.rf_origin, "left").drop("rf_origin")
    outcome = _outcome(F.col("_exists"), F.col("_in_origin"), F.coalesce(F.col("_live"), F.lit(False)), "eligible")
    return c.withColumn("outcome", outcome).drop("_exists", "_in_origin", "_live")


# ---------------------------------------------------------------- notes

def note_key(order_name: Column, invoice_id: Column) -> Column:
    """Identity of a credit note: kind, order, source invoice and unit 0."""
    return doc_key(F.lit("out_refund"), order_name, invoice_id, F.lit(0))


def _note_fields(run_date: dt.date, created: Column) -> dict[str, Column]:
    def on(c):
        return F.when(created, c)
    return {
        "note_date": on(F.lit(run_date)),
        "note_state": on(F.lit("draft")),
        "ref": on(F.concat(F.lit(POLICY.reversal_ref_prefix), F.col("invoice_name"))),
        "payment_reference": on(F.col("invoice_name")),
        "l10n_mx_edi_origin": on(F.concat(F.lit(POLICY.credit_origin_prefix), F.col("invoice_uuid"))),
        "l10n_mx_edi_usage": on(F.lit(POLICY.credit_usage)),
        "l10n_mx_edi_payment_method_id": on(F.lit(POLICY.credit_payment_method_id).cast("bigint")),
    }


def _notes_from(outcomes: DataFrame, rule: str, run_date: dt.date) -> DataFrame:
    created = outcomes.filter(F.col("outcome") == "created")
    return created.select(
        note_key(F.col("order_name"), F.col("invoice_id")).alias("doc_key"), F.lit(rule).alias("rule"),
        "order_name", "invoice_id", "invoice_name", F.lit("out_refund").alias("move_type"),
        F.lit("draft").alias("state"), "note_date", "ref", "payment_reference", "l10n_mx_edi_origin",
        "l10n_mx_edi_usage", "l10n_mx_edi_payment_method_id", "journal_id", "partner_id", "team_id",
        F.col("invoice_id").alias("reversed_entry_id"), F.col("amount_untaxed").cast("decimal(18,2)"),
        F.col("amount_total").cast("decimal(18,2)"), F.lit(run_date).alias("run_date"))


def _summary(out: DataFrame, rule: str, total: Column) -> DataFrame:
    return (out.groupBy("order_name").agg(F.max("outcome").alias("outcome"), total.alias("note_total"))
            .withColumn("rule", F.lit(rule)))


def reverse_invoices(rule: str, candidates: DataFrame, ins: CreditInputs,
                     move_lines: DataFrame | None = None) -> CreditRun:
    """Individual invoices: one draft note per posted invoice whose origin is the order.

    The posted invoices of a candidate are origin pairs of the same order and
    source, so they come from the small pair table, not from another scan of moves.
    """
    source = "payments" if rule.endswith("_payments") else "settlements"
    cand = candidates.groupBy("order_name").agg(F.max("refund_date").alias("refund_date"),
                                                F.max("live").alias("live"))
    posted = (origin_pairs(ins).filter((F.col("source") == source) & (F.col("move_type") == "out_invoice")
                                       & (F.col("move_state") == "posted"))
              .select(F.col("order_name").alias("_origin"), *HEADER))
    j = cand.join(posted, (cand.order_name == posted._origin) & ~cand.live, "left")
    outcome = (F.when(F.col("live"), "has_credit_note")
               .when(F.col("cand_move_id").isNull(), "no_invoice").otherwise("created"))
    j = j.withColumn("outcome", outcome)
    created = F.col("outcome") == "created"
    fields = _note_fields(ins.run_date, created)
    out = ins.keep(j.select(
        "order_name", "outcome", F.when(created, F.col("cand_move_id")).alias("invoice_id"),
        F.when(created, F.col("invoice_name")).alias("invoice_name"), "refund_date",
        *[v.alias(k) for k, v in fields.items()],
        F.when(created, F.col("inv_journal_id")).alias("journal_id"),
        F.when(created, F.col("inv_partner_id")).alias("partner_id"),
        F.when(created, F.col("inv_team_id")).alias("team_id"),
        F.when(created, F.col("inv_untaxed")).alias("amount_untaxed"),
        F.when(created, F.col("inv_total")).alias("amount_total")), rule)
    notes = _notes_from(out, rule, ins.run_date)
    summary = _summary(out, rule, F.sum(F.when(F.col("outcome") == "created", F.col("amount_total")))
                       .cast("decimal(28,2)"))
    return CreditRun(rule, out.select(FULL_COLUMNS), notes.select(NOTE_COLUMNS),
                     _copy_invoice_lines(notes, move_lines), summary)


def _copy_invoice_lines(notes: DataFrame, move_lines: DataFrame | None) -> DataFrame:
    """Lines of a reversal note: the reversed invoice's invoice lines, unchanged."""
    if move_lines is None:
        return notes.select(
            "doc_key", F.lit(None).cast("int").alias("sequence"), F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("decimal(18,4)").alias("quantity"),
            F.lit(None).cast("decimal(18,6)").alias("price_unit"), F.lit(None).cast("decimal(5,2)").alias("discount"),
            F.lit(None).cast("array<bigint>").alias("tax_ids")).filter(F.lit(False))
    ml = move_lines.filter(~F.col("exclude_from_invoice_tab")).select(
        "move_id", "sequence", "name", "product_id", "quantity", "price_unit", "discount", "tax_ids")
    n = notes.select("doc_key", "invoice_id")
    return n.join(ml, n.invoice_id == ml.move_id).select(NOTE_LINE_COLUMNS)


def order_line_note(rule: str, candidates: DataFrame, ins: CreditInputs) -> CreditRun:
    """Global invoices: one draft note per eligible order with its lines at ordered quantity.

    The candidate's invoice comes from the same moves, so it always exists here.
    """
    c = candidates.withColumn("outcome", _outcome(F.lit(True), F.col("in_origin"), F.col("live")))
    created = F.col("outcome") == "created"
    lines = _order_note_lines(c.filter(created).select("order_name"), refunded_lines(ins))
    totals = lines.groupBy("order_name").agg(F.sum("untaxed").alias("_u"), F.sum("tax").alias("_t"))
    j = c.join(totals, "order_name", "left")
    untaxed = F.coalesce(F.col("_u"), F.lit(0)).cast("decimal(18,2)")
    total = (untaxed + F.coalesce(F.col("_t"), F.lit(0))).cast("decimal(18,2)")
    fields = _note_fields(ins.run_date, created)
    out = ins.keep(j.select(
        "order_name", "outcome", F.col("cand_move_id").alias("invoice_id"), "invoice_name", "refund_date",
        *[v.alias(k) for k, v in fields.items()],
        F.when(created, F.col("inv_journal_id")).alias("journal_id"),
        F.when(created, F.col("inv_partner_id")).alias("partner_id"),
        F.when(created, F.col("order_team_id")).alias("team_id"),
        F.when(created, untaxed).alias("amount_untaxed"),
        F.when(created, total).alias("amount_total")), rule)
    notes = _notes_from(out, rule, ins.run_date)
    lines = _order_note_lines(notes.select("order_name"), refunded_lines(ins))
    keyed = lines.join(notes.select("doc_key", F.col("order_name").alias("_n")), lines.order_name == F.col("_n"))
    note_lines = keyed.select(
        "doc_key", "sequence", "name", "product_id", "quantity", "price_unit",
        F.lit(0).cast("decimal(5,2)").alias("discount"), F.slice("tax_id", 1, 1).alias("tax_ids"))
    summary = _summary(out, rule, F.sum(F.when(F.col("outcome") == "created", F.col("amount_total")))
                       .cast("decimal(28,2)"))
    return CreditRun(rule, out.select(FULL_COLUMNS), notes.select(NOTE_COLUMNS), note_lines, summary)


def _order_note_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The orders' lines with a product, at ordered quantity and unit price, without discount."""
    ol = lines.filter(F.col("product_id").isNotNull()).join(orders, "order_name", "left_semi")
    untaxed = line_untaxed(F.col("product_uom_qty"), F.col("price_unit"))
    return ol.select("order_name", "sequence", "name", "product_id",
                     F.col("product_uom_qty").alias("quantity"), "price_unit", "tax_id",
                     untaxed.alias("untaxed"), line_tax(untaxed, has_tax("tax_id")).alias("tax"))


def partial_note(rule: str, rows: DataFrame, ins: CreditInputs) -> CreditRun:
    """One draft note per eligible order, one line per refunded product at the refunded quantity."""
    teams = ins.orders.select(F.col("name").alias("order_name"), F.col("team_id").alias("order_team_id"))
    j = rows.join(teams, "order_name", "left").withColumn("outcome", _outcome(F.lit(True), F.col("in_origin"), F.col("live")))
    created = F.col("outcome") == "created"
    w = Window.partitionBy("order_name")
    line_total = gross_line(F.col("quantity"), F.col("price_unit"))
    j = (j.withColumn("_note_total", F.sum(F.when(created, line_total)).over(w).cast("decimal(18,2)"))
         .withColumn("_note_untaxed", F.sum(F.when(created, F.round(F.col("quantity") * F.col("price_unit"), 2)))
                     .over(w).cast("decimal(18,2)")))
    fields = _note_fields(ins.run_date, created)
    out = ins.keep(j.select(
        "order_name", "product_id", "outcome", F.col("cand_move_id").alias("invoice_id"), "invoice_name",
        "refunded", "quantity", "price_unit", *[v.alias(k) for k, v in fields.items()],
        F.when(created, F.col("_note_total")).alias("note_total"),
        F.col("inv_journal_id").alias("journal_id"), F.col("inv_partner_id").alias("partner_id"),
        F.col("order_team_id").alias("team_id"), F.col("_note_untaxed").alias("amount_untaxed"),
        F.col("_note_total").alias("amount_total")), rule)
    notes = _notes_from(out.dropDuplicates(["order_name"]), rule, ins.run_date)
    # Name and first tax come from the order's first line with the product.
    sold = (refunded_lines(ins).filter(F.col("product_id").isNotNull()).groupBy("order_name", "product_id")
            .agg(F.min(F.struct("sequence", "id", "name", "tax_id")).alias("_line")))
    note_lines = out.filter(F.col("outcome") == "created").join(sold, ["order_name", "product_id"], "left").select(
        note_key(F.col("order_name"), F.col("invoice_id")).alias("doc_key"),
        "_line.sequence", "_line.name", "product_id",
        F.col("quantity").cast("decimal(18,4)"), "price_unit", F.lit(0).cast("decimal(5,2)").alias("discount"),
        F.slice("_line.tax_id", 1, 1).alias("tax_ids"))
    summary = _summary(out, rule, F.max("note_total").cast("decimal(28,2)"))
    return CreditRun(rule, out.select(PARTIAL_COLUMNS), notes.select(NOTE_COLUMNS), note_lines, summary)


# ---------------------------------------------------------------- rules and runs

def run_rule(rule: str, ins: CreditInputs, move_lines: DataFrame | None = None,
             per_unit_price: bool = True) -> CreditRun:
    """Candidates, recheck and drafted notes of one rule."""
    if rule in ("credit_full_individual_payments", "credit_full_individual_settlements"):
        return reverse_invoices(rule, full_candidates(rule, ins), ins, move_lines)
    if rule in ("credit_full_global_payments", "credit_full_global_settlements"):
        return order_line_note(rule, full_candidates(rule, ins), ins)
    if rule in PARTIAL_RULES:
        return partial_note(rule, partial_candidates(rule, ins, per_unit_price=per_unit_price), ins)
    raise ValueError(f"unknown rule {rule}")


def candidate_orders(rule: str, ins: CreditInputs) -> DataFrame:
    if rule in FULL_RULES:
        return full_candidates(rule, ins).select("order_name").distinct()
    return partial_candidates(rule, ins, priced=False).select("order_name").distinct()


@dataclass
class DailyRun:
    """One run of every rule: one outcome row per order, and the notes of the chosen rules."""

    outcomes: DataFrame
    runs: dict
    _notes: DataFrame | None = None
    _lines: DataFrame | None = None

    @property
    def notes(self) -> DataFrame:
        if self._notes is None:
            chosen = self.outcomes.select("order_name", "rule")
            parts = [self.runs[r].notes.join(chosen, ["order_name", "rule"], "left_semi") for r in RULES]
            self._notes = materialize_union(parts, "credit-notes")
        return self._notes

    @property
    def note_lines(self) -> DataFrame:
        if self._lines is None:
            keys = self.notes.select("doc_key")
            parts = [self.runs[r].note_lines.join(keys, "doc_key", "left_semi") for r in RULES]
            self._lines = materialize_union(parts, "credit-note-lines")
        return self._lines


def daily_run(ins: CreditInputs, move_lines: DataFrame | None = None) -> DailyRun:
    """All eight rules over one period; each order takes the first rule that finds it.

    The per-order decision is written once to the shared folder, so the stored
    notes and the outcome rows come from the same decision.
    """
    runs = {rule: run_rule(rule, ins, move_lines) for rule in RULES}
    summaries = None
    for priority, rule in enumerate(RULES):
        s = runs[rule].summary.select("order_name", "rule", "outcome", "note_total",
                                      F.lit(priority).alias("priority"))
        summaries = s if summaries is None else summaries.unionByName(s)
    best = (summaries.groupBy("order_name")
            .agg(F.min(F.struct("priority", "rule", "outcome", "note_total")).alias("b"))
            .select("order_name", F.col("b.rule").alias("rule"), F.col("b.outcome").alias("outcome"),
                    F.col("b.note_total").alias("note_total")))
    return DailyRun(materialize(best, "credit-decisions"), runs)


def document_messages(run: CreditRun, moves: DataFrame) -> DataFrame:
    """Provenance text of each created note: source invoice, order and fiscal UUID."""
    created = run.outcomes.filter(F.col("outcome") == "created").select("order_name", "invoice_id", "invoice_name")
    m = moves.select(F.col("id").alias("_id"), F.col("l10n_mx_edi_cfdi_uuid").alias("uuid"))
    j = created.join(m, created.invoice_id == m._id, "left").drop("_id")
    body = F.format_string(
        "Credit note drafted from invoice %s of order %s, fiscal UUID %s, for a marketplace refund.",
        F.col("invoice_name"), F.col("order_name"), F.coalesce(F.col("uuid"), F.lit("")))
    return j.select("order_name", "invoice_id", "invoice_name", "uuid", body.alias("body"))


def preview_candidates(ins: CreditInputs, n: int = 50) -> DataFrame:
    """Trial run: the first n candidates of full_individual_payments by refund date."""
    cand = (full_candidates("credit_full_individual_payments", ins)
            .select("order_name", F.col("cand_move_id").alias("invoice_id"), "refund_date")
            .dropDuplicates(["order_name", "invoice_id"]))
    top = cand.orderBy("refund_date", "order_name", "invoice_id").limit(n)
    w = Window.orderBy("refund_date", "order_name", "invoice_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_name", "invoice_id", "refund_date")
