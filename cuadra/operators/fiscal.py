"""Issued fiscal documents (CFDI): dedupe by UUID, match to orders, order them per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.predicates import channel_scope
from cuadra.functions.text import norm_uuid


def dedupe_fiscal_docs(docs: DataFrame) -> DataFrame:
    """One row per normalized UUID: smallest fecha, then folio, then serie."""
    best = F.min(F.struct("fecha", "folio", "serie", "total", "estatus"))
    return (docs.withColumn("uuid", norm_uuid("uuid")).groupBy("uuid").agg(best.alias("b"))
            .select("uuid", "b.folio", "b.serie", "b.fecha", "b.total", "b.estatus"))


def scoped_orders(orders: DataFrame, word: str) -> DataFrame:
    """Orders of one marketplace (channel and team name both contain word) in a billable state."""
    return orders.filter(channel_scope(word))


def match_fiscal_docs(docs: DataFrame, orders: DataFrame, order_key: str = "channel_order_reference") -> DataFrame:
    """Docs joined to orders on folio = order key; one row per UUID, smallest (fecha, order name)."""
    d = docs.select(norm_uuid("uuid").alias("uuid"), "folio", "fecha")
    o = orders.select(F.col("name").alias("order_name"), F.col(order_key).alias("_key"))
    best = F.min(F.struct("fecha", "order_name"))
    return (d.join(o, d.folio == o._key).groupBy("uuid").agg(best.alias("b"))
            .select("uuid", "b.order_name", "b.fecha"))


def match_fiscal_docs_via(docs: DataFrame, xref: DataFrame, bridge: DataFrame | None = None) -> DataFrame:
    """Docs matched to orders through a cross-reference (order name, marketplace order id).

    Without a bridge: folio = marketplace_order_id. With a bridge (no_orden, serie):
    marketplace_order_id = no_orden and the bridge's serie = folio.
    One row per UUID, smallest (fecha, order name).
    """
    d = docs.select(norm_uuid("uuid").alias("uuid"), "folio", "fecha")
    x = xref.select(F.col("order_id").alias("order_name"), "marketplace_order_id")
    if bridge is None:
        j = d.join(x, d.folio == x.marketplace_order_id)
    else:
        b = bridge.select(F.col("no_orden"), F.col("serie").alias("bridge_folio"))
        xb = x.join(b, x.marketplace_order_id == b.no_orden)
        j = d.join(xb, d.folio == xb.bridge_folio)
    best = F.min(F.struct("fecha", "order_name"))
    return j.groupBy("uuid").agg(best.alias("b")).select("uuid", "b.order_name", "b.fecha")


def fiscal_routes(orders: DataFrame, xref: DataFrame) -> DataFrame:
    """folio, _route and order_name of every way from a fiscal folio to a sale order.

    The folio is the order's reference (0); a cross-reference row gives the order for it (1);
    another row gives it as the folio of a marketplace order that has an order (2).
    """
    names = orders.select(F.col("name").alias("order_name"))
    known = xref.select("marketplace_order_id", "order_name").distinct().join(names, "order_name", "left_semi")
    folios = xref.select("marketplace_order_id", F.col("serie").alias("folio")).filter("folio is not null").distinct()
    return (orders.select(F.col("channel_order_reference").alias("folio"), F.lit(0).alias("_route"), F.col("name").alias("order_name"))
            .unionByName(known.select(F.col("marketplace_order_id").alias("folio"), F.lit(1).alias("_route"), "order_name"))
            .unionByName(folios.join(known, "marketplace_order_id").select("folio", F.lit(2).alias("_route"), "order_name"))
            .filter("folio is not null"))


def documented_orders(docs: DataFrame, orders: DataFrame, xref: DataFrame) -> DataFrame:
    """Names of the orders that an issued fiscal document reaches by any route."""
    issued = docs.filter(norm_uuid("uuid") != "").select("folio")
    return fiscal_routes(orders, xref).join(issued, "folio", "left_semi").select("order_name").distinct()


def trace_fiscal_docs(docs: DataFrame, orders: DataFrame, xref: DataFrame) -> DataFrame:
    """The sale order of each issued document, and the route its folio took to it.

    The first route of `fiscal_routes` wins. Each folio is reduced to its best order before
    the documents are joined.
    """
    best = fiscal_routes(orders, xref).groupBy("folio").agg(F.min(F.struct("_route", "order_name")).alias("_to"))
    issued = docs.select(norm_uuid("uuid").alias("uuid"), "folio", "fecha").filter("uuid <> ''")
    found = F.struct(F.coalesce("_to._route", F.lit(3)).alias("route"), "fecha", F.col("_to.order_name").alias("order_name"))
    return (issued.join(best, "folio", "left").groupBy("uuid").agg(F.min(found).alias("_m"))
            .select("uuid", F.element_at(F.array(*map(F.lit, ("folio", "xref", "bridge", "none"))), F.col("_m.route") + 1)
                    .alias("route"), "_m.order_name", "_m.fecha"))


def fiscal_docs_per_order(matches: DataFrame) -> DataFrame:
    """Per order: its docs as an array of (uuid, fecha) sorted by fecha then uuid."""
    docs = F.array_sort(F.collect_list(F.struct("fecha", "uuid")))
    return (matches.groupBy("order_name").agg(docs.alias("_d"))
            .select("order_name",
                    F.transform("_d", lambda x: F.struct(x["uuid"].alias("uuid"), x["fecha"].alias("fecha")))
                    .alias("docs"),
                    F.size("_d").alias("n_docs")))


def first_fiscal_doc(matches: DataFrame) -> DataFrame:
    """The first doc of each order by (fecha, uuid)."""
    return (matches.groupBy("order_name").agg(F.min(F.struct("fecha", "uuid")).alias("b"))
            .select("order_name", "b.uuid", "b.fecha"))


def first_move_attachment(attachments: DataFrame) -> DataFrame:
    """Lowest attachment id per invoice among attachments of model account.move."""
    return (attachments.filter(F.col("res_model") == "account.move").groupBy("res_id")
            .agg(F.min("id").alias("attachment_id")))


def fiscal_files_by_uuid(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(by_uuid, skipped, repeated) from a folder listing (path, modification_time, length, content).

    A fiscal file's last path part ends in '.xml' exactly; its UUID is the rest,
    trimmed and upper-cased. The earliest modification_time, then smallest path,
    wins. Bytes are joined back only for the winners.
    """
    base = F.regexp_extract("path", r"([^/]*)$", 1)
    listing = files.select("path", "modification_time", "length", base.alias("file_name"))
    is_xml = F.col("file_name").endswith(".xml")
    xml = listing.filter(is_xml).withColumn(
        "uuid", norm_uuid(F.expr("substring(file_name, 1, length(file_name) - 4)")))
    skipped = listing.filter(~is_xml | F.col("file_name").isNull()).select(
        "path", F.lit("not_xml").alias("reason"))
    best = (xml.groupBy("uuid")
            .agg(F.min(F.struct("modification_time", "path", "length")).alias("b"), F.count(F.lit(1)).alias("n"))
            .select("uuid", "b.path", "b.modification_time", "b.length", "n"))
    repeated = best.filter(F.col("n") > 1).select("uuid", F.col("n").alias("n_files"))
    content = files.select(F.col("path").alias("_p"), "content")
    by_uuid = (best.drop("n").join(content, F.col("path") == F.col("_p")).drop("_p")
               .select("uuid", "path", "modification_time", "length", "content"))
    return by_uuid, skipped, repeated


def match_files(files: DataFrame, invoices: DataFrame) -> DataFrame:
    """path, uuid, outcome and invoice of each file; `invoices` holds doc_key, order_name, unit_no and an upper-cased uuid.

    A file's uuid is its name without the ending '.xml'. Of several files of one invoice,
    the earliest, then the smallest path, is the one to stamp it with; others are duplicates.
    """
    uuid = F.regexp_extract("path", r"(?s)([^/]*)\.xml$", 1)
    named = files.select("path", "modification_time", F.when(F.col("path").endswith(".xml"), uuid).alias("uuid"))
    first = named.groupBy("uuid").agg(F.min(F.struct("modification_time", "path")).alias("first")).select("uuid", F.col("first.path").alias("first"))
    known = invoices.join(first, "uuid", "left").withColumn("known", F.lit(True))
    outcome = (F.when(F.col("uuid").isNull(), "not_fiscal").when(F.col("known").isNull(), "no_invoice")
               .when(F.col("path") == F.col("first"), "stamped").otherwise("duplicate"))
    return named.join(known, "uuid", "left").select("path", "uuid", outcome.alias("outcome"), "order_name", "unit_no", "doc_key")
