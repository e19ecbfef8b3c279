from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from made_documents import make_documents, prose
from tarmac.llm.queries import toxicity_scores
from tarmac.llm.toxicity import infer_labels, mine_lexicon, score_documents


def test_held_out_labels_are_predicted(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    checked = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id")
    rates = {r.toxic: r.rate for r in checked.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    # some labels are wrong: their texts have nothing that marks toxic ones
    assert rates[1] > 0.88 and rates[0] < 0.01


def test_lexicon_has_the_words_of_toxic_texts(spark):
    # "zzgrubber" and "qqfoul" stand for insults
    rows = [(prose(i, 60) + (" zzgrubber zzgrubbers" if i % 4 == 0 else " qqfoul" if i % 4 == 1 else ""), int(i % 4 < 2))
            for i in range(200)]
    lexicon = mine_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(lexicon.terms) == {"zzgrubber", "qqfoul"}
    assert lexicon.votes(["Zzgrubbered! " + prose(1, 50), None])[:, :2].max(1).tolist() == [
        lexicon.votes(["zzgrubber " + prose(1, 50)])[0, :2].max(), 0]


def test_inferred_labels_mend_wrong_ones():
    draw = np.random.default_rng(2)
    truth = draw.random(3000) < 0.2
    # three good voters, of which one has four copies, and two that know nothing
    votes = np.array([draw.random(3000) < np.where(truth, 0.8, 0.05) for _ in range(3)] + [draw.random(3000) < 0.3 for _ in range(2)])
    votes = np.vstack([votes, *[votes[:1]] * 4]).T.astype(float)
    given = np.where(draw.random(3000) < 0.1, ~truth, truth).astype(int)
    belief = infer_labels(votes, given)
    assert ((belief > 0.5) == truth).mean() > 0.97 > ((given == 1) == truth).mean()


def test_odd_documents_are_scored(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(5, 1), (3, 0), (10, 0), (10, 1), (3, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    scored = score_documents(odd_documents, labels).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score_documents(odd_documents, labels.where("toxic = 1")).collect()} == {1.0}
    assert {r.predicted for r in score_documents(odd_documents, labels.limit(0)).collect()} == {0}
    assert score_documents(no_documents, labels).count() == 0
    docs = make_documents(spark, [prose(i, 40) + " qqfoul" * (i % 2) for i in range(100)])
    some = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    assert {r.doc.doc_id % 2 == r.predicted for r in score_documents(docs, some).collect()} == {True}
