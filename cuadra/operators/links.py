"""Links between sale orders and moves: by origin text, by id text, and the existence guards.

A global invoice names hundreds of thousands of orders in one origin text.
Membership is therefore tested by exploding each referenced origin once into
(move_id, item) rows and semi-joining on (move_id, order_name), never by
copying the long text onto every order row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.text import first_int, name_has_marker, origin_items
from cuadra.policy import POLICY


def invoices_by_origin(moves: DataFrame, orders: DataFrame) -> DataFrame:
    """Moves whose origin is exactly an order's name (individual invoices)."""
    m = moves.select(F.col("id").alias("move_id"), "invoice_origin", "move_type", "state",
                     F.col("amount_total").alias("invoice_total"))
    o = orders.select(F.col("name").alias("order_name"), F.col("amount_total").alias("order_total"))
    return (m.join(o, m.invoice_origin == o.order_name)
            .select("move_id", "order_name", "move_type", "state", "invoice_total", "order_total"))


def invoices_by_id_text(orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Orders linked to the move named first in their invoice id text."""
    o = (orders.select(F.col("name").alias("order_name"), first_int("invoice_ids").alias("first_id"))
         .filter(F.col("first_id").isNotNull()))
    m = moves.select(F.col("id").alias("move_id"), "invoice_partner_display_name",
                     F.col("amount_total").alias("invoice_total"))
    return (o.join(m, o.first_id == m.move_id)
            .select("order_name", "move_id", "invoice_partner_display_name", "invoice_total"))


def credit_note_origins(moves: DataFrame) -> DataFrame:
    """Origins of moves whose name carries the credit-note marker, in any state."""
    return (moves.filter(name_has_marker("name") & F.col("invoice_origin").isNotNull())
            .select(F.col("invoice_origin").alias("cn_origin")).distinct())


def without_credit_note(df: DataFrame, moves: DataFrame, name_col: str = "order_name",
                        origins: DataFrame | None = None) -> DataFrame:
    """Rows whose order is not the origin of any credit-note-named move, cancelled or not."""
    cn = origins if origins is not None else credit_note_origins(moves)
    return df.join(cn, df[name_col] == cn.cn_origin, "left_anti")


def live_refund_origins(moves: DataFrame, ignore_cancelled: bool = True) -> DataFrame:
    """Origins of refund moves; with ignore_cancelled, cancelled refunds do not count."""
    refunds = moves.filter(F.col("move_type") == "out_refund")
    if ignore_cancelled:
        refunds = refunds.filter(F.col("state") != "cancel")
    return refunds.select(F.col("invoice_origin").alias("rf_origin")).filter(
        F.col("rf_origin").isNotNull()).distinct()


def without_live_refund(df: DataFrame, moves: DataFrame, ignore_cancelled: bool,
                        name_col: str = "name") -> DataFrame:
    rf = live_refund_origins(moves, ignore_cancelled)
    return df.join(rf, df[name_col] == rf.rf_origin, "left_anti")


def origin_members(moves: DataFrame) -> DataFrame:
    """(move_id, item) for every order name listed in a move's origin."""
    return (moves.filter(F.col("invoice_origin").isNotNull())
            .select(F.col("id").alias("member_move_id"),
                    F.explode(origin_items("invoice_origin")).alias("member_name")))


def flag_origin_membership(pairs: DataFrame, moves: DataFrame, move_col: str = "move_id",
                           name_col: str = "order_name", out_col: str = "in_origin") -> DataFrame:
    """Adds out_col: the order name is an exact item of the move's origin (false when NULL).

    Only the moves referenced by `pairs` are exploded, once each.
    """
    wanted = pairs.select(F.col(move_col).alias("wanted_id")).distinct()
    referenced = moves.join(wanted, moves.id == wanted.wanted_id, "left_semi")
    members = origin_members(referenced).distinct().withColumn("_hit", F.lit(True))
    out = pairs.join(members, (pairs[move_col] == members.member_move_id)
                     & (pairs[name_col] == members.member_name), "left")
    return (out.withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("member_move_id", "member_name", "_hit"))


def public_moves(moves: DataFrame) -> DataFrame:
    """Moves addressed to the general public (global invoices)."""
    return moves.filter(F.col("invoice_partner_display_name") == POLICY.public_name)
