from __future__ import annotations

import os
import re

import numpy as np
from pyspark.sql import functions as F

from made_documents import make_documents, prose
from tarmac.llm.host_quality import host_verdicts, judge_documents, measure_text
from tarmac.llm.quality_ranking import THRESHOLD, fit_ranking, learn_ranking, score_documents
from tarmac.llm.queries import quality_scores


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_measures_match_their_definition():
    repeated = prose(1, 40)
    for text in [None, "", "  a\x1cb", "a b c d e a b c d e f", "x " * 30, "l 1\nl 1\n\n \nl 1 \r\n", f"{repeated} # {repeated}"]:
        assert measure_text(text) == plain_measures(text)


def test_documents_of_a_poor_host_go(spark):
    good, poor = [prose(i, 60) for i in range(60)], ["$$$ &&& *** " * 20 for _ in range(40)]
    docs = make_documents(spark, good + poor + [prose(99, 60)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 60, "good").otherwise("poor"))
    kept = {r.doc.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == set(range(60))


def test_small_hosts_are_drawn_to_the_corpus(spark):
    row = lambda host, n: (host, n, 0, 0, 1, 0, 0)
    rows = [row(f"h{h}", 5 if i < 3 else 50) for h in range(20) for i in range(30)] + [row("tiny", 5)]
    measured = spark.createDataFrame(
        rows, "host string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    rates = {r.host: r.short for r in host_verdicts(measured).collect()}
    assert 0.05 < rates["h1"] < 0.15 and rates["h1"] < rates["tiny"] < 0.5


def test_failure_rates_follow_the_prior_of_all_hosts(spark):
    draw = np.random.default_rng(4)
    sizes, rates = draw.integers(1, 200, 40), draw.beta(2, 6, 40)
    short = {f"h{i}": draw.random(n) < rate for i, (n, rate) in enumerate(zip(sizes, rates))}
    measured = spark.createDataFrame(
        [(host, 5 if fails else 50, 0, 0, 1, 0, 0) for host, found in short.items() for fails in found.tolist()],
        "host string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    everyone = np.concatenate(list(short.values()))
    mean = everyone.mean()
    # how far hosts lie from the mean, less what equal hosts would by chance
    spread = np.mean([(found.mean() - mean) ** 2 for found in short.values() for _ in found]) - mean * (1 - mean) * len(
        short) / len(everyone)
    strength = mean * (1 - mean) / spread - 1
    for row in host_verdicts(measured).collect():
        want = (short[row.host].sum() + mean * strength) / (len(short[row.host]) + strength)
        assert abs(row.short - want) < 1e-9 and row.rejected == (want > 0.5)


def test_odd_documents_are_judged(spark, odd_documents, no_documents):
    rows = judge_documents(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(not r.kept for r in rows if not r.doc.text)
    assert judge_documents(no_documents).count() == 0
    labels = spark.createDataFrame([(5, 1), (3, 0), (3, None), (None, 1)], "doc_id long, quality int")
    scored = score_documents(odd_documents, labels).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in score_documents(odd_documents, labels.where("quality = 1")).collect()} == {0.5}
    assert score_documents(no_documents, labels).count() == 0


def test_ranking_orders_pairs():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(600, 4))
    good = x @ np.array([2.0, -1.0, 0.0, 0.5]) + draw.normal(size=600) * 0.1 > -1
    score = fit_ranking(x, good).score(x)
    assert ((score >= THRESHOLD) == good).mean() > 0.95


def test_held_out_labels_are_predicted(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null")
    checked = quality_scores(spark, tables).where("held_out").join(labels, "doc_id")
    assert checked.agg(F.avg(F.expr("double(predicted = quality)"))).first()[0] > 0.95


def test_weights_minimise_the_loss_over_all_pairs():
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 3)) * [1, 5, 0.2] + [0, 10, 3]
    z = (x - x.mean(0)) / x.std(0)
    good = z @ np.array([1.0, -0.5, 0.3]) + draw.normal(size=300) > 0
    pairs = (z[good][:, None] - z[~good][None]).reshape(-1, 3)
    loss = lambda w: np.logaddexp(0, -pairs @ w).mean() + 0.5e-3 * w @ w
    best = np.zeros(3)
    for _ in range(2000):
        best += 0.5 * (pairs.T @ (1 / (1 + np.exp(pairs @ best))) / len(pairs) - 1e-3 * best)
    fitted = fit_ranking(x, good).weights
    assert loss(best) <= loss(fitted) < loss(best) * 1.01 < loss(np.zeros(3)) * 0.9


def test_all_labelled_documents_are_learned_from(spark):
    # 21,000 short made-up texts; the poor ones, a few in a hundred, hold symbols
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.expr(
        "concat_ws(' ', 'report', id, repeat('word ', int(id % 7)), if(id % 40 = 0, '### $$$ %%%', 'end.'))").alias("text"))
    labels = docs.select("doc_id", F.expr("int(doc_id % 40 != 0)").alias("quality"))
    rows = docs.select(F.size(F.split("text", r"\s+")).alias("words")).toPandas()
    ranking = learn_ranking(docs, labels, part_rows=4_000)
    assert abs(ranking.mean[0] - np.log1p(rows["words"]).mean()) < 1e-9
    scored = score_documents(docs, labels).select("doc.doc_id", "predicted").join(labels, "doc_id")
    assert scored.where("predicted != quality").count() == 0
