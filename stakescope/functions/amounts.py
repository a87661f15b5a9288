"""Column expressions on money amounts.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakescope.schema import AMOUNT_TYPE

# Accepted amount text once outer ASCII spaces are removed: an optional minus
# sign, ASCII digits, and optionally a point with one or two digits.
AMOUNT_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# Amounts must stay strictly below this in absolute value to fit DECIMAL(10,2).
AMOUNT_LIMIT = Decimal("100000000")


def strip_ascii_spaces(text: Column) -> Column:
    """``text`` without leading and trailing ASCII spaces (U+0020 only)."""
    return F.regexp_replace(text, r"^ +| +\z", "")


def amount_text_valid(text: Column) -> Column:
    """True when ``text`` is a valid amount or NULL (a NULL amount is allowed)."""
    core = strip_ascii_spaces(text)
    well_formed = core.rlike(AMOUNT_TEXT_PATTERN)
    # Leading zeros carry no value; without them a well-formed text too long
    # for DECIMAL(38,2) is truly out of range, which try_cast reports as NULL.
    short = F.regexp_replace(core, r"^(-?)0+([0-9])", "$1$2")
    in_range = F.abs(short.try_cast("decimal(38,2)")) < F.lit(AMOUNT_LIMIT)
    return text.isNull() | (well_formed & F.coalesce(in_range, F.lit(False)))


def parse_amount_text(text: Column) -> Column:
    """The exact DECIMAL(10,2) of a valid amount text, else NULL."""
    core = F.regexp_replace(strip_ascii_spaces(text), r"^(-?)0+([0-9])", "$1$2")
    return F.when(amount_text_valid(text) & text.isNotNull(), core.try_cast(AMOUNT_TYPE))


# Clear amounts in other spellings: a decimal comma, or digits grouped in threes before a decimal mark.
CLEAR_AMOUNT_PATTERN = (
    r"^-?([0-9]+([.,][0-9]{1,2})?"
    r"|[0-9]{1,3}(,[0-9]{3})+\.[0-9]{1,2}"
    r"|[0-9]{1,3}(\.[0-9]{3})+,[0-9]{1,2}"
    r"|[0-9]{1,3}([ \u00a0\u202f][0-9]{3})+[.,][0-9]{1,2})\z"
)
CURRENCY = "PLN"


def clear_amount(text: Column) -> Column:
    """The amount that ``text`` clearly means though it is spelt differently, else NULL.

    Outer white space, full-width digits and one leading or trailing currency
    code are allowed, as are decimal commas and grouped digits.  Without a decimal
    mark, ``12,500`` could mean two amounts, so it is not clear.
    """
    core = F.translate(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""), "０１２３４５６７８９", "0123456789")
    leading = rf"(?iU)^{CURRENCY}\s*"
    core = F.when(core.rlike(leading), F.regexp_replace(core, leading, "")).otherwise(
        F.regexp_replace(core, rf"(?iU)\s*{CURRENCY}\z", "")
    )
    places = r"[.,]([0-9]{1,2})\z"
    whole = F.regexp_replace(F.regexp_replace(core, places, ""), "[^0-9-]", "")
    plain = F.concat(whole, F.when(core.rlike(places), F.concat(F.lit("."), F.regexp_extract(core, places, 1))).otherwise(""))
    return F.when(core.rlike(CLEAR_AMOUNT_PATTERN), parse_amount_text(plain))


def amount_above(amount: Column, threshold) -> Column:
    """``amount > threshold`` against an exact decimal literal.

    Keeping the literal decimal (not a float) lets the comparison reach the
    Parquet reader as a pushed filter.
    """
    return amount > F.lit(Decimal(str(threshold)))


def tax(amount: Column, rate: float = 0.19) -> Column:
    """``amount * rate`` as double; NULL for a NULL amount."""
    return amount * F.lit(float(rate))


def nearest_centre(amount: Column, centres) -> Column:
    """0-based index of the centre nearest ``amount``, centres in rising order.

    The line is split at the midpoints of neighbouring centres; an amount on a
    midpoint goes to the lower centre.  NULL amount gives NULL.
    """
    ordered = sorted(Decimal(str(c)) for c in centres)
    if not ordered:
        raise ValueError("at least one centre is needed")
    if len(set(ordered)) != len(ordered):
        raise ValueError("centres must be distinct")
    index = F.lit(0)
    for lo, hi in zip(ordered, ordered[1:]):
        index = index + F.when(amount > F.lit((lo + hi) / 2), 1).otherwise(0)
    return F.when(amount.isNotNull(), index.cast("int"))
