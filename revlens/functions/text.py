"""Text measures: ASCII stripping, word counts, tokens and non-ASCII checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parse import _col

# Characters above U+007F, which the cleaning job deletes.
NON_ASCII = r"[^\x00-\x7F]"
# A word: a maximal run of characters other than the white space Python's
# str.split() recognises (U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000). The class lists what a word
# may hold, which Java matches several times faster than a negated one.
WORD = (
    r"[\x21-\x84\x00-\x08\x0E-\x1B\x86-\x9F\xA1-\x{167F}\x{1681}-\x{1FFF}\x{200B}-\x{2027}"
    r"\x{202A}-\x{202E}\x{2030}-\x{205E}\x{2060}-\x{2FFF}\x{3001}-\x{10FFFF}]+"
)
# A token: a maximal run of ASCII letters, digits and underscores.
TOKEN = r"\w+"


def strip_non_ascii(c) -> Column:
    """Delete characters above U+007F; null or empty text gives null, so wholly
    non-ASCII text becomes ''."""
    return F.regexp_replace(F.nullif(_col(c), F.lit("")), NON_ASCII, "")


def has_non_ascii(c) -> Column:
    """True when the text holds a character above U+007F; null text holds none."""
    return F.coalesce(_col(c).rlike(NON_ASCII), F.lit(False))


def only_non_ascii(c) -> Column:
    """True when the text is non-empty and made only of characters above U+007F."""
    v = _col(c)
    return F.coalesce((F.length(v) > 0) & (F.regexp_replace(v, NON_ASCII, "") == ""), F.lit(False))


def word_count(c, null_count: int = 0) -> Column:
    """Number of whitespace-separated words; null text counts ``null_count``."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(WORD)), F.lit(null_count)).cast("int")


def tokens(c) -> Column:
    """Lower-cased runs of ASCII word characters, in order, repeats kept; null gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(TOKEN), 0)
