"""Content keys and repeatable per-row random numbers.

Cleaned reviews carry no identifier, so a review is named by the MD5 of its
ten cleaned values. Copies of a review in different files share that key, and
every keyed draw (sampling, train/test split, folds) depends only on it, never
on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import CLEANED_COLUMNS

# Separator between values in the key text (the unit separator, U+001F).
KEY_SEPARATOR = "\u001f"
NULL_TEXT = "<null>"


def row_key(columns=CLEANED_COLUMNS) -> Column:
    """Lower-case hex MD5 of the values as text, nulls written <null>, joined by U+001F."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in columns]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def content_digest(columns) -> Column:
    """A digest that two rows share only if all values do, nulls being equal.

    Each value is preceded by its length, so no text can pass for another split
    of the same characters, and a null differs from every text.
    """
    def part(name: str) -> Column:
        # Adding zero makes a negative zero equal to zero, as grouping does.
        value = (F.col(name) + 0.0 if name == "star_rating" else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def uniform(salt: str, key) -> Column:
    """A number in [0, 1) drawn from ``salt`` and the key: the first eight hex digits
    of MD5(salt || ':' || key) read unsigned and divided by 2^32."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key_col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
