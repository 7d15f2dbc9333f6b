"""Typed readings of the all-string landed columns.

Each function takes and returns a Column and stays inside Spark's generated
code; bad input gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A non-negative integer in ASCII digits.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c) -> Column:
    """Trimmed decimal text as double; unparseable text or NaN gives null ('4.0' gives 4.0)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_int(c) -> Column:
    """Integer text as int; anything else (such as 'N/A' or '4.5') gives null."""
    return _col(c).try_cast("int")


def to_date_strict(c) -> Column:
    """A real calendar date written yyyy-MM-dd; other text gives null."""
    v = _col(c)
    return F.when(v.rlike(ISO_DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))


def flag_strict(c) -> Column:
    """1 for 'Y', 0 for 'N', null for anything else."""
    v = _col(c)
    return F.when(v == "Y", 1).when(v == "N", 0).cast("int")


def flag_default_zero(c) -> Column:
    """1 for 'Y', otherwise 0 (null included)."""
    return F.when(_col(c) == "Y", 1).otherwise(0).cast("int")


def flag_keep_null(c) -> Column:
    """1 for 'Y', null for null, 0 for anything else."""
    return (_col(c) == "Y").cast("int")


def rating_label(c, threshold: float = 3.0) -> Column:
    """1.0 when the rating is strictly above ``threshold``, else 0.0 (null included)."""
    return F.when(_col(c) > threshold, 1.0).otherwise(0.0)


def is_digits(c) -> Column:
    """True when the text is a non-negative integer in ASCII digits."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))
