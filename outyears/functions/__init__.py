"""Column expressions for the cells, headers and years of a ledger sheet."""
