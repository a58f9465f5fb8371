"""cuadra: marketplace billing and refund reconciliation as Spark DataFrame jobs.

Tables of sale orders, invoices, payments, settlement reports and issued fiscal
documents go in; credit notes, invoices, corrections and audit reports come out,
each as a lazily planned DataFrame that Spark partitions and shuffles.
"""

from cuadra.policy import DEFAULT_PERIOD, RUN_DATE, Period, Policy, POLICY

__all__ = ["DEFAULT_PERIOD", "RUN_DATE", "Period", "Policy", "POLICY"]
