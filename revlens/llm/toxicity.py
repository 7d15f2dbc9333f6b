"""Toxicity scores from the lengths that two zstandard dictionaries compress to.

One dictionary holds words and word stems that toxic texts use and ordinary texts
lack, the other what ordinary texts are full of. A text is cut into windows of
one word. A window counts as toxic when it compresses shorter with the toxic
dictionary by a calibrated number of bytes. Ordinary texts have such windows by
chance, the more the longer they are. So each one is evidence for a toxic text and
every window without is evidence against it, as much as their shares in texts of
both kinds say. The evidence gives the probability that was measured on texts kept
apart for that.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored

FIT_ROWS = 8_000
MAX_CACHED_WORDS = 150_000
# A window is its word five times over: a frame too short for the format to
# compress would have the same length with any dictionary.
TILES = 5
# Shorter matches are not worth a sequence to the compressor.
SHORTEST_STEM = 4
LONGEST_STEM = 32
# How much larger the share of toxic texts with a stem must be than that of ordinary ones.
CONTRAST = 5
# Toxic texts that must have it, in number and as a share.
FEWEST_TEXTS, LEAST_SHARE = 5, 0.03
TOXIC_BYTES, ORDINARY_BYTES = 4096, 8192
# Savings in bytes that may mark a toxic window.
LEAST_SAVINGS = range(1, 10)
# Positions this close to a dictionary's end are never matched.
TAIL = b"\0" * 16
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the bytes a toxic window saves at least, the evidence it
    adds and any window takes away, and the probability of a toxic text at rising
    levels of evidence."""

    toxic: bytes
    ordinary: bytes
    saving: int = 1
    gain: float = 0.0
    loss: float = 0.0
    levels: tuple[float, ...] = (0.0,)
    chances: tuple[float, ...] = (0.0,)

    def evidence(self, saved: list[int]) -> float:
        """Log odds by which a text's windows speak for a toxic text.

        The whole text counts or, so that a toxic passage shows in a text of any
        length, its most toxic stretch. A text of n windows has about n * n
        stretches to choose from, which the stretch has to make up for.
        """
        at = np.flatnonzero(np.array(saved, int) >= self.saving)
        whole = self.gain * len(at) - self.loss * len(saved)
        if not len(at):
            return whole
        height = self.gain * np.arange(len(at)) - self.loss * at
        stretch = (height - np.minimum.accumulate(height)).max() + self.gain - self.loss
        return float(max(whole, stretch - 2 * np.log(len(saved))))


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _stems(text: str | None) -> set[str]:
    """All beginnings of a text's words, whole words included."""
    return {w[:end] for w in set(_words(text)) for end in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}


def _toxic_stems(counts: dict, common: dict, toxic: int, ordinary: int) -> dict:
    """Stems characteristic of toxic texts, with the number of texts that have them.

    ``counts`` and ``common`` say how many of the ``toxic`` and the ``ordinary``
    texts have a stem. Of stems that start one another and are as frequent, the
    longest stays.
    """
    found = {
        s: n for s, n in counts.items()
        if n >= max(FEWEST_TEXTS, LEAST_SHARE * toxic) and n * max(1, ordinary) > CONTRAST * common.get(s, 0) * toxic
    }
    same = {s[:-1] for s, n in found.items() if found.get(s[:-1]) == n}
    return {s: n for s, n in found.items() if s not in same}


def _ordinary_words(text: str | None, toxic: dict) -> set[str]:
    """The words of a text that begin with no toxic stem."""
    return {w for w in set(_words(text)) if not any(w[:end] in toxic for end in range(SHORTEST_STEM, len(w) + 1))}


def _dictionary(counts: dict, size: int) -> bytes:
    """The commonest words up to ``size`` bytes, commonest last, where matches are cheapest."""
    out, used = [], 0
    for word, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        used += len(piece := f" {word} ".encode())
        if used > size:
            break
        out.append(piece)
    return b"".join(reversed(out)) + TAIL


def _length_with(content: bytes):
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_GREEDY, min_match=4,
        window_log=14, chain_log=13, hash_log=13, search_log=4,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(dict_data=data, compression_params=params).compress
    return lambda window: len(compress(window))


class _Savings(dict):
    """Bytes a word saves with the toxic dictionary, kept for words seen before."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _length_with(toxic), _length_with(ordinary)

    def __missing__(self, word: str) -> int:
        window = (f" {word}" * TILES + " ").encode("utf-8", "replace")
        self[word] = saved = self.ordinary(window) - self.toxic(window)
        return saved

    def of(self, text: str | None) -> list[int]:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        return list(map(self.__getitem__, _words(text)))


def _windows(saved: list[int]) -> list[int]:
    """All windows, and those that save at least each of ``LEAST_SAVINGS``."""
    return [len(saved)] + [int((np.array(saved, int) >= least).sum()) for least in LEAST_SAVINGS]


def _candidates(model: ToxicityModel, usual: list[int], toxic: list[int]) -> list[ToxicityModel]:
    """One model for each saving that may mark a toxic window, weighted by the
    ``_windows`` of ordinary and of toxic texts."""
    out = []
    for at, least in enumerate(LEAST_SAVINGS, start=1):
        low, high = ((n[at] + 1) / (n[0] + 1) for n in (usual, toxic))
        high = max(low, high)
        out.append(replace(model, saving=least, gain=float(np.log(high / low)), loss=float(high - low)))
    return out


def _calibrated(models: list[ToxicityModel], evidence: list[list[float]], labels: list[int], share: float) -> ToxicityModel:
    """The model that tells the labels best, with its chances. ``evidence`` has
    a row for each label and a column for each model."""
    best = None
    for model, found in zip(models, np.array(evidence).T):
        # Neighbouring levels are merged until the share of toxic texts rises with the evidence.
        steps: list[list] = []  # lowest and highest evidence, toxic texts, texts
        for x, label in sorted(zip(found.tolist(), labels)):
            steps.append([x, x, label, 1])
            while len(steps) > 1 and (steps[-2][1] == steps[-1][0] or steps[-2][2] * steps[-1][3] >= steps[-1][2] * steps[-2][3]):
                _, high, toxic, texts = steps.pop()
                steps[-1][1:] = high, steps[-1][2] + toxic, steps[-1][3] + texts
        rate = np.maximum.accumulate([(toxic + share) / (texts + 1) for _, _, toxic, texts in steps])
        levels, chances = [x for step in steps for x in step[:2]], np.repeat(rate, 2)
        likely = np.interp(found, levels, chances)
        surprise = -np.log(np.where(np.array(labels, bool), likely, 1 - likely)).mean()
        if best is None or surprise < best[0]:
            best = surprise, replace(model, levels=tuple(levels), chances=tuple(map(float, chances)))
    return best[1]


def _evidence(models: list[ToxicityModel], texts) -> list[list[float]]:
    """For each text its evidence by each model; the models share their dictionaries."""
    savings = _Savings(models[0].toxic, models[0].ordinary)
    return [[m.evidence(saved) for m in models] for saved in map(savings.of, texts)]


def fit_texts(rows: list[tuple[str | None, int]]) -> ToxicityModel:
    """Fit on (text, label) pairs in memory: two in three build the dictionaries, the
    others calibrate. Without labels of both kinds every text gets the share
    of toxic labels."""
    # Copies of one text weigh no more than the text.
    rows = list(dict.fromkeys(rows))
    build, rest = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    share = sum(label for _, label in rows) / max(1, len(rows))
    kinds = [[t for t, label in build if bool(label) == kind] for kind in (False, True)]
    common, counts = (Counter(s for t in texts for s in _stems(t)) for texts in kinds)
    toxic = _toxic_stems(counts, common, len(kinds[1]), len(kinds[0]))
    ordinary = Counter(w for t in kinds[0] for w in _ordinary_words(t, toxic))
    model = ToxicityModel(
        _dictionary(toxic, TOXIC_BYTES), _dictionary({w: n for w, n in ordinary.items() if n > 1}, ORDINARY_BYTES), chances=(share,)
    )
    if not toxic or len({bool(label) for _, label in rest}) < 2:
        return model
    savings = _Savings(model.toxic, model.ordinary)
    windows = [np.sum([_windows(savings.of(t)) for t, label in rest if bool(label) == kind], axis=0) for kind in (False, True)]
    models = _candidates(model, *windows)
    return _calibrated(models, _evidence(models, [t for t, _ in rest]), [label for _, label in rest], share)


def _texts_with(texts: DataFrame, parts) -> DataFrame:
    """How many toxic and ordinary texts have each of the strings ``parts`` finds
    in a text: part, toxic, ordinary."""

    def count(batches):
        for batch in batches:
            found: tuple = (Counter(), Counter())
            for row in batch.to_pylist():
                found[row["toxic"]].update(parts(row["text"]))
            both = list(found[0].keys() | found[1].keys())
            columns = [pa.array(both, pa.string())] + [pa.array([n[p] for p in both], pa.int64()) for n in found[::-1]]
            yield pa.RecordBatch.from_arrays(columns, ["part", "toxic", "ordinary"])

    counts = texts.select("text", "toxic").mapInArrow(count, "part string, toxic long, ordinary long")
    return counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on the whole texts of at most ``rows`` labelled documents, as ``fit_texts`` does.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (1 or 0; null
    labels are left out). The sample is the labels whose ids hash lowest, so
    refits on the same tables agree. Texts are counted and measured where they
    lie; only the dictionaries' words and a few numbers a text are collected.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", (F.col("toxic") != 0).cast("int").alias("toxic"), F.xxhash64("text").alias("hash")
    )
    # Copies of one text weigh no more than the text.
    texts = texts.dropDuplicates(["hash", "toxic"]).repartition(spark.sparkContext.defaultParallelism, "hash")
    texts = stored(texts.withColumn("apart", F.pmod("hash", F.lit(3)) == 0), "labelled")
    sizes = {(r.apart, r.toxic): r["count"] for r in texts.groupBy("apart", "toxic").count().collect()}
    build, rest = texts.where("not apart"), texts.where("apart")
    share = sum(n for (_, toxic), n in sizes.items() if toxic) / max(1, sum(sizes.values()))
    n_toxic, n_ordinary = sizes.get((False, 1), 0), sizes.get((False, 0), 0)
    enough = (F.col("toxic") >= max(FEWEST_TEXTS, LEAST_SHARE * n_toxic)) & (
        F.col("toxic") * max(1, n_ordinary) > CONTRAST * n_toxic * F.col("ordinary")
    )
    stems = _texts_with(build, _stems).where(enough).collect()
    toxic = _toxic_stems({r.part: r.toxic for r in stems}, {r.part: r.ordinary for r in stems}, n_toxic, n_ordinary)
    words = _texts_with(build.where("toxic = 0"), lambda text: _ordinary_words(text, toxic)).where("ordinary > 1")
    # A word takes three bytes or more of a dictionary.
    words = words.orderBy(F.desc("ordinary"), "part").limit(ORDINARY_BYTES // 3).collect()
    model = ToxicityModel(
        _dictionary(toxic, TOXIC_BYTES), _dictionary({r.part: r.ordinary for r in words}, ORDINARY_BYTES), chances=(share,)
    )
    if not toxic or not (sizes.get((True, 0)) and sizes.get((True, 1))):
        return model

    @F.pandas_udf("array<long>")
    def windows(texts: pd.Series) -> pd.Series:
        savings = _savings(model)
        return pd.Series([_windows(savings.of(t)) for t in texts])

    sums = [F.sum(F.get("windows", F.lit(at))) for at in range(len(LEAST_SAVINGS) + 1)]
    found = {r[0]: r[1:] for r in rest.select("toxic", windows("text").alias("windows")).groupBy("toxic").agg(*sums).collect()}
    models = _candidates(model, found[0], found[1])

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(_evidence(models, texts))

    seen = sorted(rest.select("hash", "toxic", measured("text").alias("evidence")).collect())
    return _calibrated(models, [r.evidence for r in seen], [r.toxic for r in seen], share)


@lru_cache(maxsize=2)
def _savings(model: ToxicityModel) -> _Savings:
    return _Savings(model.toxic, model.ordinary)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the probability, from 0 to 1, that a whole text is toxic.

    Null and empty texts have no window and score as evidence for neither side.
    A column already named ``out`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        savings = _savings(model)
        found = [model.evidence(savings.of(t)) for t in texts]
        return pd.Series(np.interp(found, model.levels, model.chances), dtype=float)

    return docs.withColumn(out, chance(F.col(text)))
