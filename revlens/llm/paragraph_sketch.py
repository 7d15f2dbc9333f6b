"""Document fingerprints as invertible Bloom lookup sketches of sentence digests.

A digest carries a checksum of itself, and a cell of a sketch is the XOR of the
digests hashed to it. Subtracting the sketches of two versions cancels what they
share. A cell left with one digest gives that digest away; taking it out of its
other cells frees more, until the differing sentences are known. When that
fails, larger sketches are tried. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Three hashes, each with its own third of the cells, whose number is a power of
# two. A fingerprint is small and tells versions apart that differ in a few sentences.
FINGERPRINT_CELLS = 12
SIZES = (12, 24, 48)
PER_SKETCH = 5
ROUNDS = 12
CHECK = 65521  # the largest prime of 16 bits
# A piece ends with its sentence or line: where to cut.
SENTENCE_END = r"\n|(?<=[.!?])(?=\s)|(?<=[。！？])(?![。！？])"
# Longer ones also end after about every eighth word, told by the word itself so
# that an insertion moves no later end, and after each 32nd where words repeat.
LONG_SENTENCE = 200
WORD = r"\s*\S+\s*$|\s*\S+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _cut(piece: Column) -> Column:
    """A long sentence in parts that end at words chosen by their digests."""
    def parts(words: Column) -> Column:
        last = F.size(words) - 1
        marked = F.transform(words, lambda w, i: F.when((F.pmod(F.xxhash64(F.trim(w)), F.lit(8)) == 0) | ((i % 32 == 31) & F.array_contains(F.slice(words, F.greatest(i - 7, F.lit(1)), F.lit(8)), w)) | (i == last), i + 1))
        return _let(F.filter(marked, lambda i: i.isNotNull()), lambda ends: F.transform(ends, lambda end, k: _let(
            F.when(k == 0, 0).otherwise(F.get(ends, k - 1)), lambda start: F.array_join(F.slice(words, start + 1, end - start), "")
        )))

    return _let(F.regexp_extract_all(piece, F.lit(WORD), F.lit(0)), parts)


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's sentences, long ones in parts; none for null or empty text."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), SENTENCE_END), lambda p: p != "")
    # A long piece without words is white space and stays whole.
    parts = F.transform(pieces, lambda p: F.when((F.length(p) > LONG_SENTENCE) & (F.trim(p) != ""), _cut(p)).otherwise(F.array(p)))
    hashed = F.transform(F.flatten(parts), lambda p: F.shiftright(F.xxhash64(p), 16))
    return F.array_distinct(F.transform(hashed, lambda h: F.shiftleft(h, 16).bitwiseOR(F.pmod(h, F.lit(CHECK)))))


def _place(digest: Column, third: int, cells: int) -> Column:
    """The digest's place in one third of the cells."""
    return F.shiftright(digest, 18 + 12 * third).bitwiseAND(F.lit(cells // 3 - 1).cast("long"))


def _toggle(cells: Column | None, digests: Column, size: int) -> Column:
    """Put digests into cells, or take them out if they are there."""
    def cell(i: int) -> Column:
        third, place = divmod(i, size // 3)
        start = F.lit(0).cast("long") if cells is None else F.get(cells, F.lit(i))
        return F.aggregate(digests, start, lambda held, d: F.when(_place(d, third, size) == place, held.bitwiseXOR(d)).otherwise(held))

    return F.array(*map(cell, range(size)))


def sketch(digests: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """The sketch of an array of digests."""
    return _toggle(None, digests, cells)


def subtract(one: Column, other: Column) -> Column:
    """Cells of what only one of two sketches holds."""
    return F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))


def peel(difference: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """The digests in a subtracted sketch; null when cells remain that no round can open."""
    state = lambda left, found, over: F.struct(left.alias("cells"), found.alias("found"), F.lit(over).alias("over"))
    alone = lambda c: (c != 0) & (F.pmod(F.shiftright(c, 16), F.lit(CHECK)) == c.bitwiseAND(F.lit(0xFFFF).cast("long")))

    def one_round(now: Column, _: Column) -> Column:
        opened = _let(F.array_distinct(F.filter(now["cells"], alone)), lambda x: F.when(F.size(x) == 0, state(now["cells"], now["found"], True)).otherwise(
            state(_toggle(now["cells"], x, cells), F.concat(now["found"], x), False)
        ))
        return F.when(now["over"], now).otherwise(opened)

    start = state(difference, F.array().cast("array<bigint>"), False)
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)
    return _let(done, lambda s: F.when(F.forall(s["cells"], lambda c: c == 0), s["found"]))


def _deal(digests: Column) -> Column:
    """Digests in groups of about ``PER_SKETCH``, told by their hashes. They are dealt
    out in two steps, each with the square root of the groups."""
    def split(own: Column, ways: Column, digit) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), ways - 1), lambda g: F.filter(own, lambda x: digit(x["h"]) == g))

    groups = F.ceil(F.size(digests) / PER_SKETCH) + 1
    ways = F.struct(F.ceil(F.sqrt(groups)).alias("first"), F.ceil(groups / F.ceil(F.sqrt(groups))).alias("then"))
    hashed = F.transform(digests, lambda d: F.struct(d.alias("d"), F.xxhash64(d).alias("h")))
    dealt = _let(ways, lambda w: _let(hashed, lambda items: F.flatten(F.transform(
        split(items, w["first"], lambda h: F.pmod(h, w["first"])),
        lambda part: split(part, w["then"], lambda h: F.pmod(F.shiftright(h, 32), w["then"])),
    ))))
    return F.transform(dealt, lambda group: F.transform(group, lambda x: x["d"]))


def _of_group(digests: Column) -> Column:
    """The digests that a group of both texts' digests holds once. The same digest
    of the other text cancels it, as subtracting that text's sketch would."""
    alone = F.filter(digests, lambda x: F.size(F.filter(digests, lambda y: y == x)) == 1)
    return F.coalesce(*[peel(sketch(digests, n), n) for n in SIZES], alone)


def differing(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Digests that only one of two texts has.

    The texts' own sketches are tried first, then one sketch for each few digests,
    and larger ones where that fails. Groups that all ``SIZES`` leave entangled
    are told by comparing their digests.
    """
    # More digests than cells never come free.
    near = F.abs(F.size(a) - F.size(b)) <= FINGERPRINT_CELLS
    in_groups = F.flatten(F.transform(_deal(F.concat(a, b)), _of_group))
    return F.coalesce(F.when(near, peel(subtract(sketch_a, sketch_b))), in_groups)


def as_text(cells: Column) -> Column:
    """A sketch as text: its cells in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.lower(F.hex(c))), " ")


def add_sketches(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """For each text column in ``texts`` add ``<name>_digests`` and ``<name>_sketch``,
    named by the mapping's values. Null and empty texts have empty sketches."""
    docs = docs.withColumns({f"{name}_digests": paragraph_digests(F.col(c)) for c, name in texts.items()})
    return with_sketches(docs, texts.values())


def with_sketches(docs: DataFrame, names) -> DataFrame:
    """Add ``<name>_sketch`` to documents that have ``<name>_digests``."""
    return docs.withColumns({f"{name}_sketch": sketch(F.col(f"{name}_digests")) for name in names})


def likeness(one: str, other: str) -> Column:
    """Shared sentences as a share of all sentences of two texts that went
    through ``add_sketches``, from 0 to 1; two empty texts are alike."""
    a, b = F.col(f"{one}_digests"), F.col(f"{other}_digests")
    found = F.size(differing(a, b, F.col(f"{one}_sketch"), F.col(f"{other}_sketch")))
    both = F.size(a) + F.size(b)
    return _let(found, lambda apart: F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart)))
