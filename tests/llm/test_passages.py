import random

from revlens.llm import line_dedup


def brute_force(docs, min_words):
    """Cut every shortest block of enough words that was seen at an earlier place."""
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        lines = text.split("\n")
        size = [max(1, len(line.split())) for line in lines]
        blocks = set()
        for i in range(len(lines)):
            ends = [j for j in range(i, len(lines)) if sum(size[i : j + 1]) >= min_words]
            starts = [j for j in range(i + 1) if sum(size[j : i + 1]) >= min_words]
            blocks |= {(i, ends[0])} if ends else set()
            blocks |= {(starts[-1], i)} if starts else set()
        cut = set()
        for a, b in sorted(blocks):
            block = "\n".join(lines[a : b + 1])
            cut |= set(range(a, b + 1)) if block in seen else set()
            seen.add(block)
        out[key] = ("\n".join(x for i, x in enumerate(lines) if i not in cut), len(cut))
    return out


def test_cut_lines_equal_brute_force(spark):
    draw = random.Random(4)
    lines = [" ".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(12)] + [""]
    docs = [(i, "\n".join(draw.choices(lines, k=draw.randint(1, 14)))) for i in range(120)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for min_words in (3, 10):
        got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(table, min_words).collect()}
        assert got == brute_force(docs, min_words)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(4, f"own\n{passage}"), (4, f"own\n{passage}"), (2, passage), (None, "short"), (7, None), (8, ""), (9, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as removed_lines", "2 as _last")
    got = sorted(((r.doc_id, r.text, r.removed_lines) for r in line_dedup.drop_repeated_passages(docs).collect()), key=str)
    assert got == sorted([(4, "own", 1), (4, "own", 1), (2, passage, 0), (None, "short", 0), (7, None, 0), (8, "", 0), (9, "short", 0)], key=str)
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0
