import random
import re
from collections import Counter

from revlens.llm import spelling


def apart(a, b):
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    near = {w: [v for v in counts if apart(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        out.add((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return out


def test_acceptor_numbers_and_pairs():
    draw = random.Random(3)
    words = sorted({(draw.randint(0, 3), *draw.choices(range(3), k=draw.randint(1, 5))) for _ in range(250)})
    acceptor = spelling.Acceptor(words)
    assert len(acceptor.final) < sum(map(len, words)) / 5
    pairs = {frozenset((words[i], words[j])) for i, j in acceptor.pairs_one_edit_apart()}
    assert pairs == {frozenset((a, b)) for a in words for b in words if a[0] == b[0] and apart(a[1:], b[1:])}


def test_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(2, 8))) for _ in range(700)}
    counts = {w: draw.choice([3, 4, 7, 7, 20, 90, 500]) for w in words}
    frame = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    for block in (spelling.BLOCK_WORDS, 20):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
        rows = spelling.group_variants(frame.where("word is not null")).collect()
        assert len(rows) == len(counts) and {tuple(r) for r in rows} == expected(counts)
    assert None not in {r.word for r in spelling.near_words(frame).collect()}
    assert spelling.group_variants(frame.limit(0)).collect() == []


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CHARS", 50)
    texts = [(1, "École ECOLE don't x²y " * 40), (2, None), (3, ""), (4, "über" * 30), (5, "日本" * 60 + "Tōkyō")]
    texts += [(None, "école"), (1, "école")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    counts = Counter()
    for _, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if "A" <= c <= "Z" else c for c in run)] += 1
    rows = spelling.count_words(frame).collect()
    assert {r.word: r.n for r in rows} == counts and len(rows) == len(counts)
