"""Explicit schemas of the input tables, so scans never infer or merge footers."""

from pyspark.sql import types as T

MONEY = "decimal(18,2)"
PRICE = "decimal(18,6)"
QTY = "decimal(18,4)"

SCHEMAS: dict[str, str] = {
    "sale_orders": (
        "id bigint, name string, state string, date_order timestamp_ntz, amount_total decimal(18,2), "
        "invoice_count int, invoice_ids string, channel string, team_name string, channel_order_id string, "
        "channel_order_reference string, yuju_pack_id string, partner_id bigint, partner_name string, "
        "partner_shipping_id bigint, team_id bigint, user_id bigint, currency_id bigint, medium_id bigint, "
        "source_id bigint, fiscal_position_id bigint, payment_term_id bigint, note string, reference string, "
        "transaction_ids array<bigint>"),
    "order_lines": (
        "id bigint, order_id bigint, order_name string, sequence int, display_type string, name string, "
        "product_id bigint, product_name string, product_uom bigint, product_qty decimal(18,4), "
        "product_uom_qty decimal(18,4), qty_delivered decimal(18,4), qty_invoiced decimal(18,4), "
        "price_unit decimal(18,6), discount decimal(5,2), price_subtotal decimal(18,2), "
        "price_total decimal(18,2), tax_id array<bigint>, analytic_tag_ids array<bigint>"),
    "products": "id bigint, default_code string, name string, type string, list_price decimal(18,2)",
    "moves": (
        "id bigint, name string, move_type string, state string, invoice_origin string, invoice_date date, "
        "amount_total decimal(18,2), amount_untaxed decimal(18,2), partner_id bigint, "
        "invoice_partner_display_name string, journal_id bigint, team_id bigint, "
        "invoice_payment_term_id bigint, edi_state string, l10n_mx_edi_cfdi_uuid string, "
        "l10n_mx_edi_usage string, l10n_mx_edi_origin string, l10n_mx_edi_payment_method_id bigint, "
        "reversed_entry_id bigint, ref string, payment_reference string, narration string"),
    "move_lines": (
        "id bigint, move_id bigint, sequence int, name string, account_name string, product_id bigint, "
        "product_uom_id bigint, quantity decimal(18,4), price_unit decimal(18,6), discount decimal(5,2), "
        "tax_ids array<bigint>, sale_line_ids array<bigint>, exclude_from_invoice_tab boolean, "
        "debit decimal(18,2), credit decimal(18,2), date date, date_maturity date"),
    "payments": (
        "payment_id bigint, order_id string, paid_amt decimal(18,2), refunded_amt decimal(18,2), "
        "shipping_amt decimal(18,2), payment_date_last_modified timestamp_ntz, pay_status string, "
        "status_detail string, date_created timestamp_ntz"),
    "order_items": (
        "order_id string, pack_id string, sku_id string, sku_unit_price decimal(18,2), quantity int, "
        "title string, last_updated timestamp_ntz"),
    "settlements": (
        "order_id string, fecha string, tipo string, sku string, descripcion string, "
        "total decimal(18,2), tarifas_de_amazon decimal(18,2)"),
    "fiscal_docs": (
        "uuid string, folio string, serie string, fecha timestamp_ntz, total decimal(18,2), "
        "rfc_receptor string, estatus string"),
    "fiscal_files": "path string, modification_time timestamp_ntz, length bigint, content binary",
    "attachments": (
        "id bigint, name string, res_model string, res_id bigint, mimetype string, datas binary, "
        "create_date timestamp_ntz"),
    "order_xref": "marketplace_order_id string, order_name string, serie string",
    "worklists": "sheet string, row_num int, so_name string, record_id bigint",
    # Tables the jobs write and later read back.
    "edi_docs": "id bigint, move_id bigint, edi_format_id bigint, edi_format_name string, attachment_id bigint, state string",
    "pickings": "id bigint, name string, state string, origin string, scheduled_date timestamp_ntz, date_done timestamp_ntz",
    "picking_worklist": "row_num bigint, record_id bigint",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])
