"""Mix documents of overlapping sources to a target number of words for each source.

Documents are summed by the set of sources they belong to. A min-cost flow
routes the words of each set to the sources' quotas; a first pass over a set is
cheap and each repetition dearer, so nothing repeats while unused words would
do. Documents of a set are then taken in a seeded order until its flow is met.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ordered import prefix_sums
from .storage import set_aside, stored

MAX_SETS = 10_000
ROWS_A_BUCKET = 2_000
HELPERS = ("_set", "_bucket", "_draw", "_start", "_all", "_flow", "_middle")


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(total: float, weights: list[float], most: list[float]) -> list[float]:
    """Divide ``total`` by weight; what exceeds a limit is shared again by
    weight among the others until no share is above its limit."""
    shares, open_ = [0.0] * len(weights), set(range(len(weights)))
    while open_:
        weight = sum(weights[i] for i in open_)
        left = total - sum(shares[i] for i in range(len(weights)) if i not in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most[i]} if weight else set(open_)
        for i in full or open_:
            shares[i] = float(most[i]) if full else left * weights[i] / weight
        if not full:
            break
        open_ -= full
    return shares


def route(sets: list[tuple[tuple, int]], quotas: dict, passes: int) -> list[dict]:
    """Min-cost flow from sets of sources to the sources' quotas.

    ``sets`` lists (sources, words). A word's n-th use costs n. Returns the
    words each set gives to each source. Successive cheapest paths: one leads
    from a set with spare words over sets that can give way to an open quota.
    """
    given = [dict.fromkeys(sources, 0) for sources, _ in sets]
    used, left = [0] * len(sets), dict(quotas)
    takers: dict = {}
    for i, (sources, _) in enumerate(sets):
        for s in sources:
            takers.setdefault(s, []).append(i)
    for level in range(1, passes + 1):
        # All uses at one cost are routed before any at the next.
        queue = [i for i, (_, words) in enumerate(sets) if words > 0]
        heapq.heapify(queue)
        while queue:
            start = queue[0]
            spare = sets[start][1] * level - used[start]
            path = _path(start, sets, given, left, takers) if spare > 0 else None
            if path is None:
                heapq.heappop(queue)
                continue
            end = path[-1][1]
            amount = min([spare, left[end]] + [given[i][s] for (_, s), (i, _) in zip(path, path[1:])])
            for at, (i, s) in enumerate(path):
                given[i][s] += amount
                if at:
                    given[i][path[at - 1][1]] -= amount
            used[start] += amount
            left[end] -= amount
    return given


def _path(start, sets, given, left, takers):
    """Steps (set, source) from ``start`` to a source with an open quota; each
    later set gives up words of the source before it. None if there is none."""
    came, queue = {start: None}, [start]
    reached: set = set()
    for i in queue:
        for s in sets[i][0]:
            if s in reached:
                continue
            reached.add(s)
            if left.get(s, 0) > 0:
                path = [(i, s)]
                while came[i] is not None:
                    path.append(came[i])
                    i = came[i][0]
                return path[::-1]
            for j in takers[s]:
                if j not in came and given[j][s] > 0:
                    came[j] = (i, s)
                    queue.append(j)
    return None


def quotas_by_weight(totals: dict, weights: list[float], total: float, passes: int) -> dict:
    """Targets for sources in code-point order, null last, whose weights repeat
    in that order; together ``total``, none above ``passes`` times the words of
    its source."""
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    own = [float(weights[i % len(weights)]) for i in range(len(order))]
    return dict(zip(order, share_out(total, own, [passes * totals[s] for s in order])))


def _routed(spark: SparkSession, found: list, quotas: dict | None, weights: tuple, share: float, passes: int) -> DataFrame:
    """The plan of ``mix`` by a min-cost flow: each set's words, flow and target."""
    sets = sorted(((tuple(r["_set"]), r.words) for r in found), key=lambda x: [(s is None, s or "") for s in x[0]])
    if quotas is None:
        totals: dict = {}
        for own, words in sets:
            for s in own:
                totals[s] = totals.get(s, 0) + words
        quotas = quotas_by_weight(totals, list(weights), share * sum(w for _, w in sets), passes)
    flow = route(sets, {s: round(q) for s, q in quotas.items()}, passes)
    return spark.createDataFrame(
        [(list(own), words, sum(given.values()), float(quotas.get(own[0], 0.0)) if own else None) for (own, words), given in zip(sets, flow)],
        "_set array<string>, _all long, _flow long, mix_target double",
    )


def _apart(sums: DataFrame, quotas: dict | None, weights: tuple, share: float, passes: int) -> DataFrame:
    """The plan of ``mix`` when no document has two sources, for any number of them.

    No words can then move between quotas, so each source's flow is its quota, or
    all its words as often as they may be used.
    """
    spark = sums.sparkSession
    own = sums.groupBy("_set").agg(F.sum("_words").alias("_all")).withColumn("_source", F.get("_set", F.lit(0)))
    most = passes * F.col("_all")
    if quotas is not None:
        wanted = spark.createDataFrame([(s, float(q)) for s, q in quotas.items()], "_name string, _quota double")
        own = own.join(wanted, F.col("_source").eqNullSafe(F.col("_name")), "left")
        target = F.coalesce("_quota", F.lit(0.0))
    else:
        order = F.struct(F.col("_source").isNull().alias("last"), "_source")
        own = prefix_sums(own.where(F.size("_set") > 0).withColumns({"_order": order, "_one": F.lit(1)}), [], "_order", ["_one"])
        own = stored(own.withColumn("_weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.col("_one_before") % len(weights)).cast("int"))), "mix")
        total, full, level = share * (own.agg(F.sum("_all")).first()[0] or 0), -1, 0.0
        while True:
            # Sources that would get more than they may keep their limit; the others share the rest.
            above = most <= level * F.col("_weight")
            now = own.agg(F.count_if(above).alias("n"), F.sum(F.when(above, most)).alias("kept"), F.sum(F.when(~above, F.col("_weight"))).alias("open")).first()
            if now.n == full or not now.open:
                break
            full, level = now.n, (total - (now.kept or 0)) / now.open
        target = F.least(most, level * F.col("_weight")) if now.open else most
    own = own.withColumn("mix_target", target.cast("double"))
    return stored(own.select("_set", "_all", F.least(most, F.round("mix_target")).cast("long").alias("_flow"), "mix_target"), "mix")


def mix(
    docs: DataFrame, size: Column, sources: Column, quotas=None, weights=(3, 1, 2),
    share: float = 1.5, passes: int = 2, seed: int = 17, key: str = "doc_id",
) -> DataFrame:
    """Add how often the mix takes each document: ``mix_copies``, from 0 to ``passes``.

    ``sources`` is the array of sources of a document, ``size`` its words.
    ``quotas`` maps sources to words; without it they follow ``weights`` and
    ``share`` (see ``quotas_by_weight``). Also adds ``mix_size``, and
    ``mix_target``, the quota of the first source. The same rows always give
    the same choice. Documents without words are taken in the first pass if
    their place in the order is. Only sums by set of sources, at most
    ``MAX_SETS``, reach the driver. More sets are planned in Spark if no document
    has two sources, and else raise an error.
    """
    spark = docs.sparkSession
    docs, back = set_aside(docs, HELPERS)
    docs = docs.drop("mix_target", "_start", "_all", "_flow").withColumns(
        {"mix_size": size, "_set": F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))}
    )
    buckets = 1 + docs.count() // ROWS_A_BUCKET
    draw = F.xxhash64(F.lit(seed), F.col(key), "mix_size")
    docs = docs.withColumn("_draw", draw).withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    sums = stored(docs.groupBy("_set", "_bucket").agg(F.sum("mix_size").alias("_words")), "mix")
    found = sums.groupBy("_set").agg(F.sum("_words").alias("words")).limit(MAX_SETS + 1).collect()
    if len(found) > MAX_SETS:
        if not sums.where(F.size("_set") > 1).isEmpty():
            raise ValueError(f"more than {MAX_SETS} sets of overlapping sources; group the sources first")
        plan = _apart(sums, quotas, weights, share, passes)
    else:
        plan = stored(_routed(spark, found, quotas, weights, share, passes), "mix")
    earlier = Window.partitionBy("_set").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_set", "_bucket", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    starts = stored(starts.join(plan, "_set"), "mix")
    before = Window.partitionBy("_set", "_bucket").orderBy("_draw", key, "mix_size").rowsBetween(Window.unboundedPreceding, -1)
    # A document is taken in a pass if its middle word lies within the flow.
    middle = F.col("_start") + F.coalesce(F.sum("mix_size").over(before), F.lit(0)) + F.col("mix_size") / 2
    taken = sum(((F.col("_middle") + n * F.col("_all") < F.col("_flow")).cast("int") for n in range(passes)), F.lit(0))
    return (
        docs.join(starts, ["_set", "_bucket"]).withColumn("_middle", middle).withColumn("mix_copies", taken)
        .drop(*HELPERS).withColumnsRenamed(back)
    )
