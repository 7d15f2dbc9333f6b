import random
import re

import xxhash

from revlens.llm import simhash
from revlens.llm.components import connected_components


def roots(nodes, links):
    """Smallest reachable node of each node, by union-find."""
    up = {n: n for n in nodes}

    def find(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text, words=3):
    parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_components_equal_union_find(spark):
    draw = random.Random(1)
    links = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({n for link in links for n in link}, links)
    assert got == {n: r for n, r in expected.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_all_fingerprints_two_bits_apart(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(300)}
    for start in list(values)[:20]:
        values |= {start ^ (1 << draw.randint(0, 63)) ^ (1 << draw.randint(0, 63)) for _ in range(3)}
    crowd = draw.getrandbits(64)  # more near-copies than a small cell holds
    values |= {crowd ^ (1 << i) ^ (1 << draw.randint(0, 63)) for i in range(64)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = [tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()]
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(apart(a, b) <= 2 for a, b in links)
    true = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if apart(a, b) <= 2]
    assert roots(signed, links) == roots(signed, true)


def test_groups_of_documents_with_odd_rows(spark):
    text = "One two three four five SIX seven eight nine ten"
    rows = [(5, text), (3, text.lower()), (9, None), (8, ""), (7, " \t\n"), (None, text), (3, text), (1, "alone"), (None, "also alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as fingerprint", "0 as component_id")
    got = sorted(map(tuple, simhash.group_near_copies(docs).collect()), key=str)
    component = {text.lower(): 3, "": 7, "alone": 1, "also alone": None}
    expected = [(i, plain_fingerprint(t), component[(t or "").lower().strip()]) for i, t in rows]
    assert got == sorted(expected, key=str)
    assert simhash.group_near_copies(docs.limit(0)).count() == 0
