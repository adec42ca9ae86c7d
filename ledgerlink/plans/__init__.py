"""Composed plans: the reconciliation, the literal preset and the backfill runner."""
