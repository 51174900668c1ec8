"""DataFrame operators of the stock ledger, grouped by domain."""
