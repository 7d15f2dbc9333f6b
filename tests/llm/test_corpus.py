import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import line_dedup, mixing, neighbours, paragraph_sketch, toxicity


def labelled(count, seed):
    """Made-up texts; those labelled 1 hold words that no other text has."""
    draw = random.Random(seed)
    common = ["".join(draw.choices("aeinrst", k=draw.randint(2, 8))) for _ in range(300)]
    rude = ["zwockel", "quimbus", "flarnog", "brizzek"]
    out = []
    for i in range(count):
        words, label = draw.choices(common, k=60), int(draw.random() < 0.3)
        for _ in range(4 * label):
            words[draw.randrange(60)] = draw.choice(rude)
        out.append((i, " ".join(words), label))
    return out


def test_toxicity_on_held_out_texts(spark):
    rows = labelled(1200, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:900]] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    odd = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (None, "zwockel quimbus")], docs.schema))
    score = {r.doc_id: r.toxicity for r in toxicity.score(odd, model).collect()}
    held_out = rows[900:]
    assert np.mean([(score[i] >= 0.5) == label for i, _, label in held_out]) > 0.97
    assert score[-1] == score[-2] < 0.5 <= score[None]


def test_toxicity_knows_unseen_forms_of_a_word():
    draw = random.Random(4)
    form = lambda word: word + "".join(draw.choices("aeinrst", k=4))
    rows = [(" ".join(form(w) if w in ("zwockel", "quimbus") else w for w in text.split()), label) for _, text, label in labelled(900, 3)]
    model = toxicity.fit_texts(rows)
    savings = toxicity._Savings(model.toxic, model.ordinary)
    assert min(savings.of("zwockelung quimbusses")) >= model.saving > max(savings.of("neunzig anders ist es"))


def test_toxicity_of_long_texts(spark):
    rows = labelled(900, 8)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    plain = " ".join(text for _, text, label in rows if not label).split()
    some = list(plain)
    some[::4000] = ["zwockel"] * len(some[::4000])
    passage = plain[:20_000] + ["zwockel", "is", "quimbus", "flarnog"] * 10 + plain[20_000:]
    long = spark.createDataFrame([(1, " ".join(some)), (2, " ".join(passage))], docs.schema)
    assert len(some[::4000]) > 6
    score = {r.doc_id: r.toxicity for r in toxicity.score(long.union(docs), toxicity.fit(docs, labels)).where("doc_id in (1, 2) and length(text) > 10000").collect()}
    assert score[1] < 0.1 and score[2] > 0.9
    # Toxic words count wherever they stand in a labelled text.
    late = docs.withColumn("text", F.concat(F.lit("anders " * 5_000), "text"))
    assert all(word in toxicity.fit(late, labels).toxic for word in (b"zwockel", b"quimbus"))


def test_fits_in_memory_and_in_tables_agree(spark):
    rows = labelled(900, 5)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    apart = {r.doc_id for r in docs.where("pmod(xxhash64(text), 3) = 0").collect()}
    rest, build = ([r[1:] for r in rows if (r[0] in apart) == kind] for kind in (True, False))
    # The fit in memory calibrates on every third pair.
    dealt = [pair for i, own in enumerate(rest) for pair in (own, *build[2 * i : 2 * i + 2])][: 3 * (len(build) // 2)]
    there, here = toxicity.fit(docs, labels), toxicity.fit_texts(dealt)
    assert set(there.toxic.split()) & set(here.toxic.split()) >= {b"zwockel", b"quimbus"}
    assert there.saving == here.saving and abs(there.gain - here.gain) < 0.5


def test_helper_columns_of_the_caller_return(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "p", 7, 8), (2, "c", "y", "q", 9, 10)], "doc_id long, text string, source string, _set string, _id int, _last int")
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.array("source"))
    cut = line_dedup.drop_repeated_passages(docs)
    for out in (mixed, cut):
        assert set(docs.columns) <= set(out.columns) and not any(c.startswith("__") for c in out.columns)
        assert sorted(map(tuple, out.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))


def test_toxicity_without_both_labels():
    assert toxicity.fit_texts([]).chances[0] == 0
    assert set(toxicity.fit_texts([("a b", 1), ("c", 1)]).chances) == {1.0}


def test_sketches_recover_differing_paragraphs(spark):
    draw = random.Random(5)
    line = lambda: f"paragraph {draw.randint(0, 60)}"
    pairs = [("\n".join(line() for _ in range(draw.randint(0, 40))), "\n".join(line() for _ in range(draw.randint(0, 40)))) for _ in range(60)]
    pairs += [(None, ""), ("same\ntext", "same\ntext"), (None, "x"), ("a\na\nb", "b\na")]
    docs = paragraph_sketch.add_sketches(spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, one string, two string"), {"one": "one", "two": "two"})
    found = paragraph_sketch.differing(*[F.col(c) for c in ("one_digests", "two_digests", "one_sketch", "two_sketch")])
    rows = docs.select("i", found.alias("found"), "one_digests", "two_digests", paragraph_sketch.likeness("one", "two").alias("near"), (F.col("one_sketch") == F.col("two_sketch")).alias("same"))
    for r in rows.collect():
        a, b = (set((p or "").split("\n")) - {""} for p in pairs[r.i])
        assert len(r.found) == len(set(r.found)) and set(r.found) == set(r.one_digests) ^ set(r.two_digests)
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.same == (a == b)


def test_half_equal_texts_share_digests(spark):
    draw = random.Random(9)
    words = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    sentences = lambda n: " ".join(" ".join(words(6)) + "." for _ in range(n))
    start, line = sentences(6), words(200)
    pairs = [(f"{start} {sentences(6)}", f"{start} {sentences(6)}"), (" ".join(line + words(200)), " ".join(line + words(200)))]
    pairs += [(" ".join(line), " ".join(words(3) + line)), ("again " * 400, "again " * 200 + sentences(9)), (" " * 500, "x")]
    docs = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, one string, two string")
    near = paragraph_sketch.add_sketches(docs, {"one": "one", "two": "two"}).select("i", paragraph_sketch.likeness("one", "two").alias("near"))
    near = {r.i: r.near for r in near.collect()}
    assert 0.2 < near[0] < 0.5 and 0.2 < near[1] < 0.5 and near[2] > 0.6 and near[3] > 0 and near[4] == 0


def test_words_are_routed_to_overlapping_sources():
    sets = [(("a",), 10), (("a", "b"), 10), (("b",), 4)]
    given = mixing.route(sets, {"a": 10, "b": 14}, 2)
    assert [sum(g.values()) for g in given] == [10, 10, 4]  # nothing repeats while words are unused
    assert given[0]["a"] + given[1]["a"] == 10 and given[1]["b"] + given[2]["b"] == 14
    twice = mixing.route(sets, {"a": 0, "b": 24}, 2)
    assert sum(g.get("b", 0) for g in twice) == 24
    assert mixing.share_out(30, [3, 1, 2], [10, 100, 100]) == pytest.approx([10, 20 / 3, 40 / 3])


def test_mix_meets_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.randint(0, 50)) for i in range(6000)] + [(None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("mix_target", F.lit("x"))
    mixed = mixing.mix(docs, F.col("size"), F.array("source"))
    got = mixed.collect()
    again = mixing.mix(docs.repartition(7), F.col("size"), F.array("source"))
    assert mixed.exceptAll(again.select(mixed.columns)).isEmpty() and len(got) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.size * r.mix_copies for r in own) == pytest.approx(own[0].mix_target, abs=50)
        assert {r.mix_copies for r in own} <= {0, 1, 2}
    assert mixing.mix(docs.limit(0), F.col("size"), F.array("source")).count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(1500, 12)).astype("float32")
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000 + i, vectors[3].tolist()) for i in range(40)]
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [None] * 12), (5080, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = 0
    for query in (asked := [i for i in ids if i % 20 == 0]):
        score = (matrix * matrix[ids == query][0]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != query][:10]
        found += len({ids[j] for j in order} & {v for v, _ in got[query]})
        assert got[query] == sorted(got[query], key=lambda x: (-x[1], x[0])) and len(got[query]) == 10
    assert set(got) == set(asked) and found >= 0.9 * 10 * len(asked)
    assert [v for v, _ in got[2020]][:5] == [3, 2000, 2001, 2002, 2003]
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_pipeline_stages(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(70))
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text, label in labelled(300, 2) if not label]
    rows += [(1000, f"{rows[0][1]}", "en", "s0", 0), (1001, f"first own line\n{passage}", "en", "s0", 0), (1002, f"{passage}\nlast own line", "en", "s1", 0), (1003, "zwockel quimbus flarnog", None, None, None), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    training = labelled(300, 2)
    spark.createDataFrame([(i, label) for i, _, label in training], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.drop_repeated_passages(spark, docs, str(tmp_path))
    texts = {r.doc_id: r.text for r in left.collect()}
    assert 1000 not in texts and texts[1002] == "last own line" and passage in texts[1001] and None in texts
    copies = docs.union(docs.where("doc_id = 1001"))
    assert corpus_pipeline.drop_near_copies(spark, copies, str(tmp_path)).where("doc_id in (1000, 1001)").count() == 1
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "token_ids", "decoded"} <= set(out.columns) and out.count() > 0


def test_mix_of_more_sources_than_are_routed(spark, monkeypatch):
    draw = random.Random(12)
    rows = [(i, draw.choice([None, *map(str, range(40))]), draw.randint(0, 9) ** 3) for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for quotas in (None, {"3": 500, None: 90, "7": 10**7}):
        mixed = lambda: sorted(map(tuple, mixing.mix(docs, F.col("size"), F.array("source"), quotas).select("doc_id", "mix_copies", F.round("mix_target", 6)).collect()))
        routed = mixed()
        with monkeypatch.context() as fewer:
            fewer.setattr(mixing, "MAX_SETS", 5)
            assert mixed() == routed
            with pytest.raises(ValueError):
                mixing.mix(docs, F.col("size"), F.array("source", F.lit("all")))


def test_vectors_meet_those_of_their_length(spark):
    rows = [(i, [float(i), 1.0][: 1 + i % 2]) for i in range(1, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id in (1, 2)"), 2).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(1, 1, 7), (1, 2, 5), (2, 1, 8), (2, 2, 6)}
