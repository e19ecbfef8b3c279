"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` writes every stage's
result to the shared folder, so that a later stage never repeats an earlier one.

Every stage gives an empty result for an empty table, and all but the last keep
the columns of their input, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import host_quality, packing, quality_ranking, repeated_passages, simhash_dedup
from tarmac.llm.queries import held_out
from tarmac.llm.storage import stored
from tarmac.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and come from a sound source.

    Null and empty texts go.  Rows without a source share one; repeated rows are judged alike."""
    return host_quality.judge_documents(docs, host="source").where("kept").select("doc.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose learned quality score reaches the threshold.

    Null texts are scored as empty ones.  If labels of one kind only are left to learn
    from, all documents stay."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return quality_ranking.score_documents(docs, labels).where("predicted = 1").select("doc.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id.

    Rows that share a doc_id are one document; rows without a doc_id all stay.  Null and
    empty texts are copies of each other."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has.

    Documents of which nothing is left stay, with an empty text; null texts stay null."""
    cut = repeated_passages.remove_repeats(docs).select("doc.*", F.struct("text", "removed").alias("cut"))
    new = {"text": F.col("cut.text"), "n_chars": F.char_length("cut.text").cast("long")}
    return cut.select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences.

    Null and empty texts have the closing id alone; long texts are cut into several pieces."""
    return packing.pack_documents(docs, capacity=2048, end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
