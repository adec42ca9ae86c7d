"""The reconciliation plan: postings and card transactions of one or many load
dates in, one ledger row per routed posting out.

The plan is a single lazy DataFrame graph. Its intermediate frames are exposed
as properties so that review and audit jobs reuse exactly the frames the ledger
is built from.

Shuffles of the large inputs, for any number of load dates:

* postings: the dictionary lookups are broadcast joins (no shuffle); card-payment
  postings are shuffled once to their distinct match signatures (with map-side
  de-duplication) and once for the final many-to-one join to their resolution;
* card rows: grouped once by descriptor and amount, which all three passes read, and
  once by account and day alone, which tells where there was any card activity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink import schemas as S
from ledgerlink.operators import candidates as C
from ledgerlink.operators import matching as M
from ledgerlink.operators import routing as R


@dataclass(frozen=True)
class Policy:
    """Options of the cascade.

    ``text_mode``: ``"contains"`` (the title contains the trimmed city and the
    stripped address contains the stripped title, neither empty) or ``"like"``
    (the same operands as LIKE patterns, as the legacy job tests them).
    ``use_pass3``: whether the weak account-only third pass may accept a card.
    """

    text_mode: str = "contains"
    use_pass3: bool = True


DEFAULT_POLICY = Policy()


def null_card_attributes() -> list:
    return [F.lit(None).cast(t).alias(n) for n, t in S.CARD_ATTRIBUTE_COLUMNS]


class ReconcilePlan:
    """Lazy reconciliation of the load dates the inputs are sliced to.

    ``inputs`` holds ``postings``, ``cards`` (both already sliced by load date),
    ``products`` and ``trx_types`` (versions; validity is checked per posting
    against its own ``due_dt``).
    """

    def __init__(self, inputs: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY):
        self.inputs = inputs
        self.policy = policy

    # Routing -------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return R.classify(self.inputs["postings"], self.inputs["products"], self.inputs["trx_types"])

    def routed(self, route: str) -> DataFrame:
        return self.classified.where(F.col("route") == route).select(*S.POSTING_NAMES)

    @cached_property
    def card_postings(self) -> DataFrame:
        return self.routed("card")

    @cached_property
    def passthrough(self) -> DataFrame:
        return self.routed("passthrough")

    @cached_property
    def dropped(self) -> DataFrame:
        return R.dropped(self.classified)

    # Card side -------------------------------------------------------------
    @cached_property
    def card_fields(self) -> DataFrame:
        return C.with_card_match_fields(self.inputs["cards"])

    @cached_property
    def pruned_cards(self) -> DataFrame:
        """Card rows on an account-day of some card-payment posting (row level, for review)."""
        return C.prune_cards(self.card_fields, self.card_postings)

    @cached_property
    def card_groups(self) -> DataFrame:
        """All card rows grouped by descriptor and amount before any join, card key or not."""
        return C.card_groups(self.card_fields)

    @cached_property
    def activity_days(self) -> DataFrame:
        """Account-days with at least one card row, whatever its card key, straight from the card rows."""
        return (self.inputs["cards"].where(F.col("acct_key").isNotNull() & F.col("trx_dt").isNotNull())
                .select("due_dt", "acct_key", "trx_dt").distinct())

    @cached_property
    def pruned_groups(self) -> DataFrame:
        """Groups on an account-day of some card-payment posting, card key or not."""
        return C.prune_groups(self.card_groups, self.signatures)

    @cached_property
    def amount_groups(self) -> DataFrame:
        return self.pruned_groups.where(F.col("dbc_key").isNotNull())

    @cached_property
    def total_groups(self) -> DataFrame:
        return C.total_groups(self.amount_groups)

    # Matching ----------------------------------------------------------------
    @cached_property
    def signatures(self) -> DataFrame:
        return M.signatures(self.card_postings)

    @cached_property
    def resolution(self) -> DataFrame:
        return M.resolve_signatures(
            self.signatures, M.activity_with_pass3(self.activity_days, self.amount_groups),
            M.pass1_candidate_lists(self.amount_groups), M.pass2_by_key(self.total_groups),
            self.policy.text_mode, self.policy.use_pass3)

    @cached_property
    def card_rows(self) -> DataFrame:
        """Card-payment posting rows with card attributes, outcome, eligibility and counts."""
        return M.attach_resolution(self.card_postings, self.resolution,
                                   extra=("eligible", "n1", "n2", "n3", "card"))

    @cached_property
    def eligible_rows(self) -> DataFrame:
        return self.card_rows.where(F.col("eligible"))

    # Ledger ------------------------------------------------------------------
    @cached_property
    def passthrough_ledger(self) -> DataFrame:
        return self.passthrough.select(*S.POSTING_NAMES, *null_card_attributes(),
                                       F.lit("passthrough").alias("outcome"))

    @cached_property
    def ledger(self) -> DataFrame:
        """One row per posting row routed card or passthrough, 54 columns."""
        return self.passthrough_ledger.unionByName(self.card_rows.select(*S.LEDGER_NAMES))

    @cached_property
    def outcomes(self) -> DataFrame:
        """(due_dt, crnt_acct_trx_key, acct_key, outcome) of every routed row, dropped ones included."""
        keep = ["due_dt", "crnt_acct_trx_key", "acct_key", "trx_amt_pln", "outcome"]
        dropped = self.classified.where(F.col("route").isin("technical", "unclassified")).select(
            *keep[:-1], F.col("route").alias("outcome"))
        return self.ledger.select(*keep).unionByName(dropped)


def reconcile(inputs: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ledger for the load dates the inputs are sliced to."""
    return ReconcilePlan(inputs, policy).ledger
