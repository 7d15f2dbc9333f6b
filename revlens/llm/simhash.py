"""Near-copies by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints two bits apart agree on at least half of four blocks of
segments, and meet in a grid cell of one of the six pairs of blocks. Within a
cell the Manhattan distance is checked first, then the exact one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .components import connected_components
from .storage import stored

MAX_BITS = 2
SMALL_CELL = 16
EVEN_BITS = 0x5555555555555555


def fingerprint_of(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of one text."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.append(0, ends[:-1])[: max(1, len(parts) - words + 1)].tolist()
    ends = (ends[words - 1 :] if len(parts) >= words else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends.tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8)
        votes += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, words: int = 3, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the word shingles of every whole text, as a long.

    A-Z are lowered and words end at ASCII white space. A text of fewer words
    than a shingle has one shingle; null, empty and blank texts have 0.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def mark(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return docs.withColumn(out, mark(F.col(text)))


def _embedding(fp: Column) -> Column:
    """Bit counts of the two-bit segments in unary (00, 01, 11), so that the
    bits in which two embeddings differ are their Manhattan distance."""
    high = F.shiftrightunsigned(fp, 1)
    some, both = fp.bitwiseOR(high), fp.bitwiseAND(high)
    even = F.lit(EVEN_BITS)
    return some.bitwiseAND(even).bitwiseOR(F.shiftleft(both.bitwiseAND(even), 1))


def _cells(embedding: Column) -> Column:
    """The grid cell of an embedding for each pair of its four blocks."""
    cells = []
    for number, pair in enumerate(combinations(range(MAX_BITS + 2), 2)):
        mask = sum(0xFFFF << (16 * block) for block in pair)
        mask -= (mask >> 63) << 64
        cells.append(F.struct(F.lit(number).alias("grid"), embedding.bitwiseAND(F.lit(mask)).alias("cell")))
    return F.array(*cells)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart.

    ``prints`` has one column, ``fp``, of distinct fingerprints. Cells of up to
    ``SMALL_CELL`` compare their pairs. Fingerprints in fuller cells are
    grouped around every value at most one bit away instead: two of them share
    such a value exactly if they are at most two bits apart, a value has at
    most 65 of them around it, and the rows grow with the fingerprints alone.
    """
    cells = prints.select("fp", _embedding(F.col("fp")).alias("e")).select("fp", "e", F.inline(_cells(F.col("e"))))
    sizes = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(cells.join(sizes, ["grid", "cell"]), "cells")
    few = shared.where(F.col("n") <= SMALL_CELL)
    a, b = few.alias("a"), few.alias("b")
    apart = lambda c: F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) <= MAX_BITS
    pairs = (
        a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fp") < F.col("b.fp")))
        .where(apart("e")).where(apart("fp"))
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    )
    bits = [0, *(1 << i for i in range(63)), -(1 << 63)]
    around = shared.where(F.col("n") > SMALL_CELL).select("fp").distinct().select(
        "fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(x)) for x in bits])).alias("centre")
    )
    stars = (
        around.groupBy("centre").agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b")
    )
    return pairs.union(stars)


def group_near_copies(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, fingerprint and ``component_id``,
    the smallest key among the documents reachable over links of at most two
    differing bits, itself included.

    Rows with a null key take part; a group of only such rows has a null
    component. Repeated rows each come back.
    """
    marked = stored(add_fingerprints(docs.select(F.col(key), F.col(text)), words, text).select(key, "fingerprint"), "fingerprints")
    fp = F.col("fingerprint").alias("fp")
    prints = stored(marked.groupBy(fp).agg(F.min(key).alias("first"), F.count("*").alias("n")), "fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fp")))
    roots = roots.select(F.col("node").alias("fp"), "root").union(roots.select("root", "root").distinct())
    linked = prints.join(roots, "fp")
    best = linked.groupBy("root").agg(F.min("first").alias("best"))
    known = linked.join(best, "root").select("fp", "best")
    # Fingerprints of one document without links need no entry.
    groups = stored(known.union(prints.where("n > 1").join(known, "fp", "left_anti").select("fp", "first")), "groups")
    return marked.join(groups, marked.fingerprint == groups.fp, "left").select(
        key, "fingerprint", F.when(F.col("fp").isNull(), F.col(key)).otherwise(F.col("best")).alias("component_id")
    )
