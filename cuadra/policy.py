"""Business constants shared by every job, kept in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole days."""

    start: dt.date
    end: dt.date

    @property
    def end_exclusive(self) -> dt.date:
        return self.end + dt.timedelta(days=1)


@dataclass(frozen=True)
class Policy:
    # Amount tolerance, in pesos, for "the refund equals the invoice".
    tolerance: Decimal = Decimal("1")
    # Largest number of whole units a partial refund may cover.
    max_refund_units: int = 20
    # Mexican VAT: rate and gross factor.
    vat_rate: Decimal = Decimal("0.16")
    vat_factor: Decimal = Decimal("1.16")
    # Tax record of VAT 16%, put on drafted credit-note lines.
    vat_tax_id: int = 2
    # Product 1 is the shipping charge, never a refundable product.
    shipping_product_id: int = 1
    # Global invoices are addressed to the general public.
    public_name: str = "PÚBLICO EN GENERAL"
    public_partner_id: int = 3
    # Marker in the name of a credit note.
    credit_note_marker: str = "RINV"
    # Fiscal codes on credit notes: usage G02 (returns), payment method 3, origin '03|<uuid>'.
    credit_usage: str = "G02"
    credit_payment_method_id: int = 3
    credit_origin_prefix: str = "03|"
    reversal_ref_prefix: str = "Reversión de: "
    # Usage S01 (no fiscal effect) for stamped public invoices.
    public_usage: str = "S01"
    # EDI: the stamped format and the legacy format it replaces.
    edi_format_id: int = 2
    legacy_edi_format_name: str = "CFDI (3.3)"
    # Payment term 1 is immediate payment; journal, bank and company default to 1.
    immediate_term_id: int = 1
    default_journal_id: int = 1
    # Order states that can never be billed.
    unbillable_states: tuple[str, ...] = ("draft", "sent", "cancel")
    # Journal accounts whose entry date a re-dating keeps.
    exempt_accounts: tuple[str, ...] = (
        "115.05.01 Mercancías enviadas no facturadas",
        "501.01.01 Costo de venta",
    )
    # Separator of order names in a global invoice's origin.
    origin_separator: str = ", "
    # Keys per batch when splitting a work list.
    batch_size: int = 1000


POLICY = Policy()

# Defaults for a run: refunds of a year and a half, reconciled on one run date.
DEFAULT_PERIOD = Period(dt.date(2023, 7, 1), dt.date(2024, 12, 31))
RUN_DATE = dt.date(2025, 1, 15)
