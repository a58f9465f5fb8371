"""Refund totals from marketplace payments and settlement reports, and their link to sale orders.

The marketplace tables pair every payment row with every item row of the same
order, so repeated item rows multiply the sums. Instead of materialising those
pairs, payments are first reduced to one row per order and items to one row
per (order, pack, SKU) with a count; the pair sums are then
`payment_sum * item_count`. Both inputs shrink before the only join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.predicates import gap_class, in_period
from cuadra.functions.text import parse_dmy
from cuadra.policy import Period

SUM = "decimal(28,2)"
NO_PACK = "None"


def payment_totals(payments: DataFrame, period: Period) -> DataFrame:
    """Refunded payment rows of the period, one row per marketplace order."""
    return (payments
            .filter((F.col("refunded_amt") > 0) & in_period("payment_date_last_modified", period))
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_pay"),
                 F.sum("refunded_amt").alias("pay_refunded"),
                 F.sum("paid_amt").alias("pay_paid"),
                 F.sum("shipping_amt").alias("pay_shipping"),
                 F.max("payment_date_last_modified").alias("pay_last")))


def item_groups(items: DataFrame) -> DataFrame:
    """Item rows counted per (order, pack, SKU)."""
    return (items.groupBy("order_id", "pack_id", "sku_id")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sum("sku_unit_price").alias("item_price_sum")))


def refund_pairs(payments: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Sums over payment x item pairs, one row per (order, pack, SKU)."""
    n_items = F.col("n_items").cast("decimal(20,0)")
    n_pay = F.col("n_pay").cast("decimal(20,0)")
    return (payment_totals(payments, period)
            .join(item_groups(items), "order_id")
            .select("order_id", "pack_id", "sku_id",
                    (F.col("pay_refunded") * n_items).alias("refunded"),
                    (F.col("pay_paid") * n_items).alias("paid"),
                    (F.col("pay_shipping") * n_items).alias("shipping"),
                    (F.col("item_price_sum") * n_pay).alias("unit_price_sum"),
                    F.col("pay_last").alias("last_refund")))


def _roll_up(pairs: DataFrame, keys: list[str], with_price: bool = False) -> DataFrame:
    aggs = [F.sum("refunded").cast(SUM).alias("refunded"),
            F.sum("paid").cast(SUM).alias("paid"),
            F.sum("shipping").cast(SUM).alias("shipping"),
            F.max("last_refund").alias("last_refund")]
    if with_price:
        aggs.append(F.sum("unit_price_sum").cast(SUM).alias("unit_price_sum"))
    return pairs.groupBy(*keys).agg(*aggs)


def order_level(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("pack_id") == NO_PACK)


def pack_level(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("pack_id").isNotNull() & (F.col("pack_id") != NO_PACK))


def both_levels(pairs: DataFrame) -> DataFrame:
    """Pairs with `level` (order or pack) and `ref_key`, its id, in place of the two ids."""
    single = F.col("pack_id") == NO_PACK
    return (pairs.filter(F.col("pack_id").isNotNull())
            .withColumn("level", F.when(single, "order").otherwise("pack"))
            .withColumn("ref_key", F.when(single, F.col("order_id")).otherwise(F.col("pack_id")))
            .drop("order_id", "pack_id"))


def refunds_by_order(payments: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Refund totals per marketplace order that is not in a pack."""
    return _roll_up(order_level(refund_pairs(payments, items, period)), ["order_id"])


def refunds_by_pack(payments: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Refund totals per pack (a cart of several marketplace orders)."""
    return _roll_up(pack_level(refund_pairs(payments, items, period)), ["pack_id"])


def refunds_by_sku(payments: DataFrame, items: DataFrame, period: Period) -> DataFrame:
    """Refund totals per order or pack and SKU, with the refund to unit-price ratio."""
    pairs = both_levels(refund_pairs(payments, items, period))
    rolled = _roll_up(pairs, ["level", "ref_key", "sku_id"], with_price=True)
    ratio = F.try_divide(F.col("refunded").cast("double"), F.col("unit_price_sum").cast("double"))
    ratio = F.when(F.col("unit_price_sum") != 0, ratio)
    return (rolled.withColumn("ratio", ratio)
            .withColumn("ratio_rounded", F.round(
                F.try_divide(F.col("refunded"), F.when(F.col("unit_price_sum") != 0, F.col("unit_price_sum"))), 0)
                .cast("bigint"))
            .select("level", "ref_key", "sku_id", "refunded", "paid", "shipping", "last_refund",
                    "unit_price_sum", "ratio", "ratio_rounded"))


def settlement_refunds(settlements: DataFrame, period: Period) -> DataFrame:
    """Refund and latest refund date per order from settlement rows.

    A row's refund is -(total - fees); rows without a readable day/month/year
    date or with a non-positive refund are dropped before summing.
    """
    refund = -(F.col("total") - F.col("tarifas_de_amazon"))
    day = parse_dmy("fecha")
    return (settlements
            .select("order_id", refund.alias("refund"), day.alias("day"))
            .filter((F.col("refund") > 0) & F.col("day").between(F.lit(period.start), F.lit(period.end)))
            .groupBy("order_id")
            .agg(F.sum("refund").cast(SUM).alias("refunded"), F.max("day").alias("refund_date")))


def attach_refunds(orders: DataFrame, totals: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Sale orders with an order-level or pack-level refund; the order level wins.

    `totals` has one row per level and ref_key. Values are taken whole from the
    winning level, never mixed. `carry` names extra order columns to keep on each row.
    """
    carry = list(carry or [])
    # Level and id make one text key. A filter on the level would give each join its own scan and
    # aggregation of the totals; this way both read the same exchange.
    keyed = totals.select(F.concat("level", F.lit(":"), "ref_key").alias("key"), "refunded", "shipping", "last_refund")
    o, p = (keyed.select(*[F.col(c).alias(f"{side}_{c}") for c in keyed.columns]) for side in "op")
    so = (orders.select(F.col("name").alias("order_name"), "channel_order_id", "yuju_pack_id", *carry)
          .filter(F.col("channel_order_id").isNotNull() | F.col("yuju_pack_id").isNotNull()))
    joined = (so.join(o, F.concat(F.lit("order:"), so.channel_order_id) == o.o_key, "left")
              .join(p, F.concat(F.lit("pack:"), so.yuju_pack_id) == p.p_key, "left")
              .filter(F.col("o_key").isNotNull() | F.col("p_key").isNotNull()))
    is_order = F.col("o_key").isNotNull()
    refunded = F.when(is_order, F.col("o_refunded")).otherwise(F.col("p_refunded"))
    shipping = F.when(is_order, F.col("o_shipping")).otherwise(F.col("p_shipping"))
    return joined.select(
        "order_name",
        F.when(is_order, "order").otherwise("pack").alias("level"),
        refunded.cast(SUM).alias("refunded"),
        shipping.cast(SUM).alias("shipping"),
        (refunded - shipping).cast(SUM).alias("net"),
        F.when(is_order, F.col("o_last_refund")).otherwise(F.col("p_last_refund")).alias("last_refund"),
        *carry)


def marketplace_refunds(orders: DataFrame, payments: DataFrame, items: DataFrame, period: Period,
                        carry: list[str] | None = None) -> DataFrame:
    """attach_refunds over the period's payment refunds."""
    totals = _roll_up(both_levels(refund_pairs(payments, items, period)), ["level", "ref_key"])
    return attach_refunds(orders, totals, carry)


def refunds_by_status(payments: DataFrame) -> DataFrame:
    """Paid and refunded sums per order, status detail and pay status; no period."""
    return (payments.groupBy("order_id", "status_detail", "pay_status")
            .agg(F.sum("paid_amt").cast(SUM).alias("paid"), F.sum("refunded_amt").cast(SUM).alias("refunded")))


def refund_gap_classes(refunds: DataFrame, moves: DataFrame) -> DataFrame:
    """Gap of each refunded order to each move whose origin is the order: near, far or edge."""
    m = moves.select(F.col("id").alias("move_id"), F.col("invoice_origin"), F.col("amount_total"))
    j = refunds.join(m, refunds.order_name == m.invoice_origin)
    gap = (F.col("refunded") - F.col("amount_total")).cast("decimal(29,2)")
    gap_net = (F.col("net") - F.col("amount_total")).cast("decimal(29,2)")
    return j.select("order_name", "move_id", gap.alias("gap"), gap_net.alias("gap_net"),
                    gap_class(gap).alias("class"), gap_class(gap_net).alias("class_net"))
