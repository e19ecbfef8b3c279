from __future__ import annotations

import re
from itertools import permutations

from pyspark.sql import functions as F

from made_documents import make_documents, prose
from tarmac.llm.filter_audit import audit_filters, with_failures


def plain_failures(rows):
    """The filters each row fails, by their definitions."""
    found = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((o.text or "") == text and None not in (o.doc_id, r.doc_id) and o.doc_id < r.doc_id for o in rows)}
        found.append({f for f, failed in fails.items() if failed})
    return found


def plain_audit(rows, good, toxic):
    """Run every order of the filters over the rows, one after the other."""
    fails, audit, total = plain_failures(rows), {}, {}
    for part in {r.lang or "" for r in rows}:
        own = [(r.doc_id, f) for r, f in zip(rows, fails) if (r.lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[part, name] = total.get((part, name), 0) + len(gone)
                audit[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in audit.items()}


def test_every_order_matches_running_the_filters(spark, odd_documents):
    texts = [prose(i % 25, 90 + 3 * (i % 9)) for i in range(60)] + ["LOUD WORDS " * 60, "a # b", "a # b", None, "", "x\x1cy " * 99 + "z"]
    made = make_documents(spark, texts, range(100, 100 + len(texts))).withColumn(
        "lang", F.expr("case doc_id % 3 when 0 then 'en' when 1 then '' end"))
    docs = made.unionByName(odd_documents)
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(130)] + [(3, None, 1), (None, 1, 1), (100, 1, None)],
                                   "doc_id long, quality int, toxic int")
    good = {i for i in range(130) if i % 2} | {100}
    toxic = {i for i in range(130) if i % 5 == 0} | {3}
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(with_failures(docs), labels).collect()}
    assert got == plain_audit(docs.collect(), good, toxic)


def test_no_documents(spark, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(with_failures(no_documents), labels).count() == 0
