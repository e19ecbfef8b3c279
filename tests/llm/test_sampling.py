from __future__ import annotations

import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
from sentencepiece import SentencePieceProcessor

from made_documents import make_documents, prose
from tarmac.llm.piece_sampling import SPACE, Lattices, Pieces, decode_column, default_model, encode_documents, encode_texts
from tarmac.llm.queries import edited_document_likeness
from tarmac.llm.weighted_sampling import Sampler, fingerprint_documents, likeness, with_next_document


def test_likeness_estimates_weighted_jaccard():
    sampler = Sampler(2048)
    base = prose(1, 700)
    for other in (base, base[:2500] + prose(2, 300), base + " ka" * 300, prose(3, 500), "none of these"):
        a, b = (Counter(t.lower().split()) for t in (base, other))
        exact = (a & b).total() / (a | b).total()
        found = likeness(*(sampler.signature(t).hex() for t in (base, other)))
        assert abs(found - exact) < 0.05


def test_next_document_and_odd_texts(spark, odd_documents, no_documents):
    docs = make_documents(spark, [prose(i, 12) for i in range(500)], [i * i for i in range(500)]).repartition(7)
    rows = sorted(with_next_document(docs, ["doc_id"]).collect(), key=lambda r: r.doc.doc_id)
    assert len(rows) == 500 and all(a.next.doc_id == b.doc.doc_id for a, b in zip(rows, rows[1:] + rows[:1]))
    prints = fingerprint_documents(odd_documents).collect()
    assert len({r.fingerprint for r in prints if r.doc_id in (0, 1, 2)}) == 1
    assert len({r.fingerprint for r in prints if r.doc_id in (5, 6)}) == 1
    chained = with_next_document(fingerprint_documents(odd_documents), ["text"]).collect()
    texts = lambda values: sorted(v or "" for v in values)
    assert texts(r.doc.text for r in chained) == texts(r.next.text for r in chained)
    assert with_next_document(fingerprint_documents(no_documents), ["text"]).count() == 0
    assert [r.next.doc_id for r in with_next_document(docs.where("doc_id = 4"), ["doc_id"]).collect()] == [4]


def segmentations(text, pieces):
    """All segmentations with their weights, by brute force."""
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            found = [pieces.known.get(text[a:b], (0, 0)) for a, b in zip((0, *cuts), (*cuts, len(text)))]
            if all(w for _, w in found):
                yield tuple(i for i, _ in found), np.prod([w for _, w in found])


def test_segmentations_have_their_exact_probability():
    pieces = Pieces(default_model())
    lattices, n = Lattices(pieces), 40_000
    lattices.add(["", "other", "thing", "\U0001F600s", "x" * 3000])
    want = dict(segmentations(f"{SPACE}thing", pieces))
    ids, sizes = lattices.sample(np.full(n, lattices.end["thing"]), np.random.default_rng(2).integers(0, 2**63, n).astype(np.uint64))
    found = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(sizes)[:-1]))
    total = sum(want.values())
    assert set(found) <= set(want)
    assert all(abs(found[s] / n - w / total) < 0.01 for s, w in want.items())


def test_decoding_is_lossless_and_repeatable(spark, odd_documents, no_documents):
    encoded = encode_documents(odd_documents)
    rows = encoded.select("doc_id", "text", "ids", decode_column(encoded.ids).alias("back")).collect()
    assert len(rows) == odd_documents.count() and all(r.back == (r.text or "") for r in rows)
    again = encode_documents(odd_documents.repartition(5)).collect()
    assert sorted(str((r.doc_id, r.ids)) for r in rows) == sorted(str((r.doc_id, r.ids)) for r in again)
    processor = SentencePieceProcessor(model_file=default_model())
    assert all(processor.decode(r.ids) == r.text for r in rows if r.text and SPACE not in r.text and "\0" not in r.text)
    assert encode_documents(no_documents).count() == 0


def test_other_keys_give_other_segmentations():
    lattices, text = Lattices(Pieces(default_model())), prose(4, 200)
    one, two = (encode_texts(lattices, [text], [key])[0].tolist() for key in (1, 2))
    assert one != two


def test_edited_texts_are_half_the_next_document(spark, scratch_dir):
    texts = [prose(1, 40), None, "añb\U0001F600c", "", "x", prose(2, 7), prose(2, 7)]
    make_documents(spark, texts, [5, 9, 12, 20, 21, 30, 44]).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = edited_document_likeness(spark, scratch_dir).orderBy("doc_id").collect()
    sampler, texts = Sampler(), [t or "" for t in texts]
    for row, text, following in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        prints = [sampler.signature(t).hex() for t in (text, edited, following)]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert [row.fingerprint, row.edited_fingerprint] == prints[:2]
        assert (row.near_edited, row.near_next) == (likeness(*prints[:2]), likeness(prints[0], prints[2]))
