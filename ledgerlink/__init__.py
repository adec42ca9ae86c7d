"""Reconciliation of account postings with debit-card transactions on Spark.

``ledgerlink.jobs`` holds the jobs; ``ledgerlink.plans.reconcile.ReconcilePlan`` is the
lazy plan they share.
"""
