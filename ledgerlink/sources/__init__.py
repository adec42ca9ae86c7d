"""Readers of the inputs and the ledger sink."""
