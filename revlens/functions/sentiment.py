"""Lexicon-based polarity of review text, computed inside Spark.

Text is lower-cased and cut into word tokens (letters with an optional
apostrophe part, such as ``isn't``) and the clause marks ``. ! ? , ;``. Each
polar word contributes its weight; an intensifier just before it multiplies
that weight; a negator just before the word, or just before its intensifier,
multiplies it by the negator's weight (-0.5). Contributions are clamped to
[-1, 1] and averaged; text without polar words scores 0.0. Clause marks are
tokens so that a modifier never reaches across them.

The lexicon is inlined into the plan, spread over hash buckets of a few terms
each, so a lookup costs the same for any lexicon; scoring is a per-row
expression with no shuffle and works in streams too.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .parse import _col

# Word tokens and the clause marks that separate them.
SENTIMENT_TOKEN = r"[a-z]+(?:'[a-z]+)?|[.!?,;]"
# A lexicon travels with every plan; more terms than any language has are refused.
MAX_LEXICON_TERMS = 5_000_000


@dataclass
class Lexicon:
    """Polar words with weights in [-1, 1], intensifiers and negators with multipliers."""

    polar: dict = field(default_factory=dict)
    intensifiers: dict = field(default_factory=dict)
    negators: dict = field(default_factory=dict)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Lexicon":
        """Read a (term, kind, weight) table, refusing one too large to inline."""
        rows = df.select("term", "kind", "weight").limit(MAX_LEXICON_TERMS + 1).collect()
        if len(rows) > MAX_LEXICON_TERMS:
            raise ValueError(f"sentiment lexicon has more than {MAX_LEXICON_TERMS} terms")
        lex = cls()
        target = {"polar": lex.polar, "intensifier": lex.intensifiers, "negator": lex.negators}
        for r in rows:
            if r.kind in target and r.term is not None and r.weight is not None:
                target[r.kind][r.term] = float(r.weight)
        return lex


def _bucket_of(term: str, buckets: int) -> int:
    return zlib.crc32(term.encode()) % buckets


def _lookup(d: dict):
    """A function from a token column to its weight, null for other tokens.

    Terms lie in as many buckets as there are terms. The table is one JSON
    literal that Spark parses once, while it plans.
    """
    if not d:
        return lambda token: F.lit(None).cast("double")
    buckets: list[dict] = [{} for _ in d]
    for term, weight in d.items():
        buckets[_bucket_of(term, len(d))][term] = float(weight)
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,double>>")
    return lambda token: F.try_element_at(F.get(table, (F.crc32(token) % len(d)).cast("int")), token)


def sentiment_tokens(c) -> Column:
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(SENTIMENT_TOKEN), 0)


def sentiment_score(c, lexicon: Lexicon) -> Column:
    """Mean clamped contribution of the polar words in the text; null text gives null.

    The token array is bound once as a lambda variable, so the tokenizing
    regex runs once per row however often neighbours are looked up, and the
    mean is folded in one pass over the contributions.
    """
    polar = _lookup(lexicon.polar)
    inten = _lookup(lexicon.intensifiers)
    neg = _lookup(lexicon.negators)

    def score_tokens(toks):
        def contribution(t, i):
            # Most tokens are not polar: they cost one lookup and stay null;
            # modifier lookups run only for polar tokens.
            p = polar(t)
            prev1 = F.get(toks, i - 1)
            prev2 = F.get(toks, i - 2)
            inten_w = inten(prev1)
            negated_by = F.when(inten_w.isNotNull(), prev2).otherwise(prev1)
            w = p * F.coalesce(inten_w, F.lit(1.0)) * F.coalesce(neg(negated_by), F.lit(1.0))
            return F.when(p.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), w)))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"))
        return F.aggregate(
            F.transform(toks, contribution),
            start,
            lambda acc, x: F.when(x.isNull(), acc).otherwise(
                F.struct((acc["total"] + x).alias("total"), (acc["n"] + 1).alias("n"))
            ),
            lambda acc: F.when(acc["n"] == 0, F.lit(0.0)).otherwise(acc["total"] / acc["n"]),
        )

    scored = F.transform(F.array(sentiment_tokens(c)), score_tokens)
    return F.when(_col(c).isNotNull(), scored[0])


def polar_term_count(c, lexicon: Lexicon) -> Column:
    """Number of polar lexicon terms among the text's tokens; null text gives null."""
    polar = _lookup(lexicon.polar)
    hits = F.filter(sentiment_tokens(c), lambda t: polar(t).isNotNull())
    return F.when(_col(c).isNotNull(), F.size(hits))
