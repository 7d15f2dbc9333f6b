"""Delete passages that repeat lines of another place, keeping the first copy.

Lines that occur once end every repeated passage, so only runs of lines that
occur again are looked at. Their suffixes are sorted by prefix doubling: the
rank of a suffix by its first 2^k lines follows from the ranks by 2^(k-1) lines
at its start and half-way. Suffixes that share their first lines form one
interval of the suffix array; where those lines hold enough words, every
suffix of the interval but the first in the corpus loses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .mixing import word_count
from .storage import set_aside, stored

MIN_WORDS = 50
# A key is frequent if it holds more than one in this many rows.
FREQUENT = 1_000


def _join_keys(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """Join ``rows`` with ``keys``, a stored table that counts each key's rows in ``n``.

    Frequent keys are few, whatever the input, and are broadcast, so that the
    rows of one key need not meet in one task. All others meet by key.
    """
    frequent = F.col("n") * FREQUENT > total
    few, many = F.broadcast(keys.where(frequent).drop("n")), keys.where(~frequent).drop("n")
    return rows.join(few, on).unionByName(rows.join(few.select(*on), on, "left_anti").join(many.hint("merge"), on))


def _numbered_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines in runs of repeated lines that hold ``min_words`` words.

    ``pos`` rises by one from line to line of a run and follows document ids.
    ``left`` counts the lines to the run's end. ``ahead`` and ``behind`` are the
    fewest lines from or up to this one that hold ``min_words`` words, or null.
    """
    lines = docs.select("_id", "_text_key", F.posexplode(F.split("_text", "\n")).alias("line_no", "line"))
    lines = stored(
        lines.select("_id", "_text_key", "line_no", F.xxhash64("line").alias("a"), F.hash("line").cast("long").alias("b"), word_count(F.col("line")).alias("words")),
        "lines",
    )
    again = stored(lines.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1"), "again")
    found = _join_keys(lines, again, ["a", "b"], lines.count()).repartitionByRange("_id", "_text_key").dropDuplicates(["_id", "_text_key", "line_no"])
    doc = Window.partitionBy("_id", "_text_key").orderBy("line_no")
    found = found.withColumn("run", F.col("line_no") - F.row_number().over(doc)).withColumn("words", F.greatest("words", F.lit(1)))
    run = Window.partitionBy("_id", "_text_key", "run")
    upto = F.sum("words").over(run.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0))
    found = found.select("*", upto.alias("upto"), F.sum("words").over(run).alias("total")).where(F.col("total") >= min_words)
    found = found.withColumn("before", F.col("upto") - F.col("words"))
    found = found.select(
        "_id", "_text_key", "line_no", "a", "b",
        F.count("*").over(run.orderBy(F.desc("line_no")).rowsBetween(Window.unboundedPreceding, 0)).alias("left"),
        F.when(F.col("before") + min_words <= F.col("total"), F.count("*").over(run.orderBy("before").rangeBetween(0, min_words - 1))).alias("ahead"),
        F.when(F.col("upto") >= min_words, F.count("*").over(run.orderBy("upto").rangeBetween(1 - min_words, 0))).alias("behind"),
    )
    return stored(found.sortWithinPartitions("_id", "_text_key", "line_no").withColumn("pos", F.monotonically_increasing_id()), "runs")


def _rank(suffixes: DataFrame, total: int) -> DataFrame:
    """Rank suffixes by the pair (a, b); those alone with their pair leave."""
    pairs = suffixes.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1")
    ranks = stored(pairs.orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id()), "ranks")
    return stored(_join_keys(suffixes, ranks, ["a", "b"], total).select("pos", "left", "rank"), "suffixes")


def repeated_positions(runs: DataFrame) -> DataFrame:
    """``pos`` of every line in a passage that occurs earlier in the corpus."""
    start = F.col("pos") - F.col("behind") + 1
    blocks = runs.where("ahead is not null").select("pos", F.col("ahead").alias("lines")).union(
        runs.where("behind is not null").select(start, "behind")
    )
    longest = blocks.agg(F.max("lines")).first()[0] or 0
    suffixes, size, out, total = runs.select("pos", "left", "a", "b"), 1, None, runs.count()
    while size <= longest:
        suffixes = _rank(suffixes, total)
        at = suffixes.select("pos", "rank")
        # Two blocks of ``size`` lines, overlapping if need be, cover the passage.
        same = blocks.where((F.col("lines") >= size) & (F.col("lines") < 2 * size))
        same = same.join(at.withColumnRenamed("rank", "head"), "pos")
        last = at.select(F.col("pos").alias("_last"), F.col("rank").alias("tail"))
        same = stored(same.join(last, F.col("pos") + F.col("lines") - size == F.col("_last")).select("pos", "lines", "head", "tail"), "blocks")
        key = ["lines", "head", "tail"]
        first = same.groupBy(*key).agg(F.min("pos").alias("first"), F.max("pos").alias("final"), F.count("*").alias("n"))
        first = stored(first.where("final > first").drop("final"), "firsts")
        later = _join_keys(same, first, key, total).where("pos > first")
        found = later.select(F.explode(F.sequence("pos", F.col("pos") + F.col("lines") - 1)).alias("pos"))
        # Stored level by level, so that no plan holds all of them.
        found = stored(found, "repeats")
        out = found if out is None else out.union(found)
        half = at.select((F.col("pos") - size).alias("pos"), F.col("rank").alias("b"))
        suffixes = suffixes.where(F.col("left") >= 2 * size).join(half, "pos").select("pos", "left", F.col("rank").alias("a"), "b")
        suffixes = stored(suffixes, "halves")
        size *= 2
    return runs.select("pos").limit(0) if out is None else out.distinct()


HELPERS = ("_id", "_text_key", "_cut_id", "_cut_key", "_keep", "_last")


def _without(lines: Column) -> Column:
    """The lines outside the cuts: those before each cut line, then the rest."""
    kept = F.flatten(F.transform("_keep", lambda k: F.slice(lines, k["start"] + 1, k["lines"])))
    rest = F.slice(lines, F.col("_last") + 2, F.greatest(F.size(lines) - F.col("_last") - 1, F.lit(0)))
    return F.array_join(F.concat(kept, rest), "\n")


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every run of whole lines of ``min_words`` words or more that occurs
    at an earlier place, in this document or one with a smaller key.

    All columns return, ``text`` without the cut lines, with ``removed_lines``
    added. A document that is a copy throughout keeps an empty text. Rows that
    repeat both key and text count as one document and keep the same lines.
    Rows with a null key come first; null texts stay null.
    """
    docs, back = set_aside(docs, HELPERS)
    whole = docs.drop("removed_lines", "_keep", "_last", "_cut_id", "_cut_key").withColumns({"_id": F.col(key), "_text_key": F.xxhash64(text)})
    runs = _numbered_runs(whole.select("_id", "_text_key", F.col(text).alias("_text")), min_words)
    cut = runs.join(repeated_positions(runs), "pos").select("_id", "_text_key", "line_no")
    previous = F.coalesce(F.lag("line_no").over(Window.partitionBy("_id", "_text_key").orderBy("line_no")), F.lit(-1))
    gap = F.struct((previous + 1).alias("start"), (F.col("line_no") - previous - 1).alias("lines"))
    cuts = cut.select("_id", "_text_key", "line_no", gap.alias("gap")).groupBy("_id", "_text_key").agg(
        F.array_sort(F.collect_list(F.when(F.col("gap.lines") > 0, F.col("gap")))).alias("_keep"),
        F.max("line_no").alias("_last"), F.count("*").alias("removed_lines"),
    )
    cuts = stored(cuts.withColumnsRenamed({"_id": "_cut_id", "_text_key": "_cut_key"}), "cuts")
    # The cuts grow with the documents, so texts meet them by key at every size.
    joined = whole.join(cuts.hint("merge"), F.col("_id").eqNullSafe(F.col("_cut_id")) & (F.col("_text_key") == F.col("_cut_key")), "left")
    return joined.withColumns({
        text: F.when(F.col("_last").isNull(), F.col(text)).otherwise(_without(F.split(text, "\n"))),
        "removed_lines": F.coalesce("removed_lines", F.lit(0)),
    }).drop(*HELPERS).withColumnsRenamed(back)
