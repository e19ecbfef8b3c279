"""The operators of this subpackage, applied to whole tables.

Each function takes the session and the folder with the tables, and returns
what its operator finds, with counts and digests instead of large values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    filter_audit,
    host_quality,
    license_scan,
    packing,
    piece_sampling,
    quality_ranking,
    repeated_passages,
    simhash_dedup,
    toxicity,
    url_filter,
    warc,
    weighted_sampling,
    whitening,
)
from tarmac.session import new_work_dir
from tarmac.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def held_out() -> Column:
    """The fifth of the documents whose labels are kept for checking."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles are linked at two bits or fewer."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), capacity=2048, end_id=1)


def document_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document, and whether it and its source pass the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return host_quality.judge_documents(docs, host="source").select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and their spans in the original."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select("doc.doc_id", "text", "removed")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def edited_document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far weighted-sampling fingerprints tell an edited text from another document.

    The edited text has its second half replaced by the beginning of the next
    document by doc_id, which is also the other document.
    """
    printed = weighted_sampling.fingerprint_documents(read_table(spark, tables_dir, "documents"))
    text, following = F.coalesce("doc.text", F.lit("")), F.coalesce("next.text", F.lit(""))
    size = F.char_length(text)
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - half), F.substring(following, F.lit(1), half))
    pairs = weighted_sampling.with_next_document(printed, ["text", "fingerprint"]).select(
        "doc.doc_id", size.cast("long").alias("n_chars"), edited.alias("text"), "doc.fingerprint",
        F.col("next.fingerprint").alias("next_fingerprint"))
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("text").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        weighted_sampling.fingerprint_column(F.col("text")).alias("edited_fingerprint"), "next_fingerprint",
    ).withColumn("near_edited", weighted_sampling.likeness_column("fingerprint", "edited_fingerprint")
    ).withColumn("near_next", weighted_sampling.likeness_column("fingerprint", "next_fingerprint")).drop("next_fingerprint")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return quality_ranking.score_documents(docs, labels).select("doc.doc_id", "score", "predicted").select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their coverage and place."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and report each record."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "warc"))
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast("long")
    return warc.read_archives(archives).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("digest", "^sha256:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of each document, and whether it decodes to the same text."""
    return piece_sampling.encode_documents(read_table(spark, tables_dir, "documents")).select("doc_id", "ids", "restored")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language, what five filters keep and remove in every order that they can run in."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return filter_audit.audit_filters(filter_audit.with_failures(docs, part="lang"), read_table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.score_documents(docs, labels).select("doc.doc_id", "score", "predicted").select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    whitened = whitening.whiten_vectors(vectors, components=16)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    return whitened.select("row.vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
