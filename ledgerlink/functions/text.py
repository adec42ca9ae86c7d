"""Column expressions that normalise the values card matching compares.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from merchant addresses and posting titles before the
# address test: the space and - * # $ , . % [ ] ' "
STRIPPED_CHARACTERS = " -*#$,.%[]'\""


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(text) -> Column:
    """Delete the space and the ten punctuation marks; case and everything else stay."""
    return F.translate(_c(text), STRIPPED_CHARACTERS, "")


def normalize_title(title) -> Column:
    """Title without outer U+0020 blanks, upper-cased by Unicode rules."""
    return F.upper(F.trim(_c(title)))


def trim_city(city) -> Column:
    """City without outer U+0020 blanks; case is kept."""
    return F.trim(_c(city))


def card_amount(settled="trx_stlmt_amt_pln", source="trx_src_amt_pln") -> Column:
    """First of settlement amount, source amount and 0, absolute, rounded half-up to a unit."""
    return F.round(F.abs(F.coalesce(_c(settled), _c(source), F.lit(0).cast("decimal(18,2)"))), 0)


def posting_amount(amount="trx_amt_pln") -> Column:
    """Absolute posting amount rounded half-up to a whole unit; NULL stays NULL."""
    return F.round(F.abs(_c(amount)), 0)


def contains_nonempty(haystack, needle) -> Column:
    """True when ``needle`` is non-empty and occurs in ``haystack``; false on NULL."""
    h, n = _c(haystack), _c(needle)
    return F.coalesce((F.length(n) > 0) & (F.instr(h, n) > 0), F.lit(False))


def _literal_backslashes(pattern: Column) -> Column:
    # Spark treats a backslash as the escape character of LIKE; doubling it makes
    # it match itself, as the pattern's author wrote it.
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def like_matches(value, pattern) -> Column:
    """``value LIKE pattern`` with a column pattern (% any run, _ one character); false on NULL."""
    return F.coalesce(F.like(_c(value), _literal_backslashes(_c(pattern))), F.lit(False))
