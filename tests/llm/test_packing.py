from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from made_documents import make_documents, prose
from tarmac.llm.packing import byte_bpe, cut, default_tokenizer, pack_documents


def check_packing(docs, rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for d in docs.collect():
        want = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        pieces = sorted(by_doc[d.doc_id], key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == want
        assert {r.doc_tokens for r in pieces} == {len(want) // 4}
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    return sum(r.length for r in rows) / (capacity * len(by_sequence))


def test_cut_covers_every_length():
    for total in range(1, 5000, 7):
        assert sum(cut(total, 2048, 128)) == total


def test_ids_equal_those_of_the_tokenizer():
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder, tokenizer = byte_bpe(f.read()), Tokenizer.from_file(default_tokenizer())
    for text in ["", " a  b\n\n c\t\x1c\x85", "it's 12³ ½ — 漢字 <|endoftext|>!", "\r\n" * 9, prose(4, 500)]:
        assert encoder.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_corpus_is_packed_tightly(spark):
    docs = make_documents(spark, [prose(i, 17 * i % 900) for i in range(300)]).repartition(5)
    assert check_packing(docs, pack_documents(docs, capacity=512, smallest=32, with_ids=True).collect(), 512) > 0.98


def test_odd_documents(odd_documents, no_documents):
    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    check_packing(docs, pack_documents(docs, with_ids=True).collect(), 2048)
    assert pack_documents(odd_documents).where("start = 0").count() == odd_documents.count()
    assert pack_documents(no_documents).count() == 0
