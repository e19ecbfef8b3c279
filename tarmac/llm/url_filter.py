"""Filtering of web pages by their URL.

Rules allow or block a host with its subdomains, below a path.  URLs that no
rule fits are judged by gradient-boosted trees on lexical features, trained on
the URLs that the rules have labelled.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import maybe_broadcast
from tarmac.session import stored

# parts that hosts are dealt into, so that no label is among its own features
HOST_PARTS = 5
# different labelled URLs that the trees learn from, at most
MAX_VECTORS = 200_000


@dataclass(frozen=True)
class Rule:
    """Allow or block ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    whole = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(whole, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(whole, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    characters = F.split(text, "")
    total = F.greatest(F.char_length(text), F.lit(1))
    counts = F.transform(F.array_distinct(characters), lambda c: F.size(F.filter(characters, lambda x: x == c)) / total)
    return F.aggregate(counts, F.lit(0.0), lambda sum_, p: sum_ - p * F.log2(p))


def lexical_features() -> dict[str, Column]:
    """Features of ``url``, ``host`` and ``path``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.char_length(url)
    return {
        "length": length,
        "host_length": F.char_length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.regexp_count("path", F.lit("/")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")),
        "entropy": _entropy(F.col("host")),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
        "secure": url.startswith("https:").cast("int"),
        "extension": F.col("path").rlike(r"\.[a-z0-9]{1,5}$").cast("int"),
    }


def _with_statistics(judged: DataFrame, key: str) -> DataFrame:
    """Add what is known of URLs that share ``key``: ``<key>_labelled``, the share of them
    that a rule has labelled, and ``<key>_blocked``, the share of those that are blocked.

    Hosts are dealt into parts, and a labelled URL gets the figures of the other parts, as
    its own label must not be among them.  The URLs of one part get those of a value
    that no rule knows, so that the trees learn to judge such URLs by other features."""
    part = F.pmod(F.xxhash64("host", F.lit(key)), F.lit(HOST_PARTS))
    judged, columns = judged.withColumn("part", part), ["urls", "labelled", "blocked"]
    counts = judged.groupBy(key, "part").agg(
        F.count("*").alias("urls"), F.count("rule_verdict").alias("labelled"), F.count_if(F.col("rule_verdict") == "block").alias("blocked"))
    known = maybe_broadcast(stored(counts.groupBy(key).agg(
        F.struct(*[F.sum(c).alias(c) for c in columns]).alias("whole"),
        F.map_from_entries(F.collect_list(F.struct("part", F.struct(*columns)))).alias("parts")), f"url-{key}"))
    ruled = F.col("rule_verdict").isNotNull()
    own = F.when(ruled, F.col("parts")[F.col("part")])
    others = {c: F.col("whole")[c] - F.coalesce(own[c], F.lit(0)) for c in columns}
    share = lambda n, of, prior: F.when(ruled & (F.col("part") == 0), F.lit(prior)).otherwise((n + 2 * prior) / (of + 2))
    return judged.join(known, key).withColumn(f"{key}_labelled", share(others["labelled"], others["urls"], 0.0)).withColumn(
        f"{key}_blocked", share(others["blocked"], others["labelled"], 0.5)).drop("part", "parts", "whole")


def label_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, the longest ``rule`` that fits, its ``rule_verdict``, and the features ``f_...``."""
    host, path = split_url(F.col("url"))
    fitting = F.array_compact(F.array(*[
        F.when(rule.fits(), F.struct(F.lit(len(rule.name)).alias("size"), F.lit(rule.name).alias("name"),
                                     F.lit(rule.verdict).alias("verdict"))) for rule in rules]))
    judged = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
              .withColumn("best", F.array_max(fitting) if rules else F.lit(None).cast("struct<name: string, verdict: string>"))
              .select("*", F.col("best.name").alias("rule"), F.col("best.verdict").alias("rule_verdict"),
                      F.substring_index("host", ".", -1).alias("suffix"), F.regexp_extract("path", "^/([^/]*)/", 1).alias("section")))
    features = lexical_features() | {f"{key}_{c}": F.col(f"{key}_{c}") for key in ("suffix", "section") for c in ("labelled", "blocked")}
    return _with_statistics(_with_statistics(judged, "suffix"), "section").select(
        "page_id", "host", "path", "rule", "rule_verdict", *[c.cast("double").alias(f"f_{n}") for n, c in features.items()])


def fit_trees(known: DataFrame, max_vectors: int = MAX_VECTORS) -> PipelineModel | None:
    """Boosted trees that tell blocked from allowed URLs, or None if the rules have labelled only one kind.

    URLs with equal features count as one row that weighs as much as all of them.  At most
    ``max_vectors`` such rows are learned from, chosen by a hash."""
    names = [c for c in known.columns if c.startswith("f_")]
    labelled = known.where("rule_verdict is not null").select(F.expr("double(rule_verdict = 'block')").alias("label"), *names)
    distinct = labelled.groupBy("label", *names).agg(F.count("*").alias("urls")).orderBy(
        F.xxhash64("label", *names), "label", *names).limit(max_vectors)
    sample = stored(distinct, "labelled-urls")
    kinds = {row["label"]: row["urls"] for row in sample.groupBy("label").agg(F.sum("urls").alias("urls")).collect()}
    if len(kinds) < 2:
        return None
    # both kinds weigh the same, however many URLs each rule happens to fit
    weight = F.col("urls") * F.when(F.col("label") == 1, 1 / kinds[1.0]).otherwise(1 / kinds[0.0]) * sum(kinds.values()) / 2
    # each tree passes over the rows several times, which a few tasks do fastest
    weighted = sample.repartition(8).withColumn("weight", weight)
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=5, weightCol="weight")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), trees]).fit(weighted)


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge the URL of every page.

    Reads ``page_id`` and ``url`` and returns, for each row, page_id, host,
    path, ``rule`` (the longest that fits, or null) and ``verdict``: the rule's,
    else that of the trees.  Null URLs and those without a host are judged like
    others.  When the rules have not labelled URLs of both kinds, there is
    nothing to learn and the rest is allowed.  Repeated rows get equal verdicts;
    an empty table gives an empty result.
    """
    known = label_urls(pages, rules)
    model = fit_trees(known)
    verdict = F.lit("allow")
    if model:
        known = model.transform(known)
        verdict = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return known.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", verdict).alias("verdict"))
