"""Structured Streaming versions of the fiscal-document dedupe and the refund totals."""
