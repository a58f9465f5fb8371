"""DataFrame building blocks: refund totals, links between documents, fiscal matching, units, ranks."""
