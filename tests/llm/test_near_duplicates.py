from __future__ import annotations

import random

import xxhash

from made_documents import make_documents, prose
from tarmac.llm import simhash_dedup
from tarmac.llm.components import connected_components
from tarmac.llm.simhash_dedup import drop_near_duplicates, near_duplicates, near_links, simhash


def plain_simhash(text, size=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_simhash_matches_its_definition():
    for text in [None, "", "\n", "One", "one two", "a b c", "É é x Y", "x " * 700, prose(5, 900)]:
        assert simhash(text) == plain_simhash(text)


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (159, 90)]
    found = connected_components(spark.createDataFrame(pairs + [(None, 3)], "a long, b long"))
    want = plain_components({n for p in pairs for n in p}, pairs)
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in want.items() if n != r}


def test_crowded_and_short_lists_link_the_same(spark, monkeypatch):
    draw = random.Random(3)
    base = draw.getrandbits(64)
    values = {base}
    while len(values) < 250:
        values.add(draw.choice(sorted(values)) ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(1, 5))))
    values = sorted(values | {draw.getrandbits(64) for _ in range(200)} | {0, 1 << 63, 2**64 - 1})
    pairs = [(i, j) for i, x in enumerate(values) for j in range(i) if (x ^ values[j]).bit_count() <= 2]
    want = plain_components(range(len(values)), pairs)
    prints = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "fingerprint long, node long")
    for limit in (2, 10, 1000):
        monkeypatch.setattr(simhash_dedup, "PAIRED_LIST", limit)
        roots = {r.node: r.root for r in connected_components(near_links(prints)).collect()}
        assert {i: roots.get(i, i) for i in want} == want


def test_odd_documents(odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    group = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert group[0] == group[1] == group[2] == 0 and group[6] == 5 and group[10] == 10
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((r.doc_id is not None, r.doc_id) for r in kept.collect())
    assert [i for _, i in ids] == [None, 0, 3, 4, 5, 7, 8, 10]
    assert near_duplicates(no_documents).count() == drop_near_duplicates(no_documents).count() == 0


def test_near_copies_are_one_group(spark):
    text = prose(8, 2000)
    docs = make_documents(spark, [text, prose(9, 2000), text.replace(" ", "  ", 40), text + "\n"])
    assert [r.component_id for r in near_duplicates(docs).orderBy("doc_id").collect()] == [0, 1, 0, 0]
