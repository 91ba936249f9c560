"""The corpus operators applied to whole tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.byte_pair import decode_texts, encode_texts
from taskpulse.llm.filter_audit import filter_interactions, judge_texts
from taskpulse.llm.fuzzy_hash import fingerprint_report
from taskpulse.llm.html_text import extract_text
from taskpulse.llm.infilling import fill_in_middle, restored_digests, restored_pieces
from taskpulse.llm.language_model import backoff_scores
from taskpulse.llm.mixing import mix_sources, size_weights
from taskpulse.llm.near_duplicates import near_duplicates
from taskpulse.llm.neighbours import nearest_vectors
from taskpulse.llm.quality import score_quality, train_quality_model
from taskpulse.llm.token_counts import prefix_counts, tokens_within
from taskpulse.llm.warc import read_archives, write_archives
from taskpulse.session import scratch_path
from taskpulse.sources.tables import read_table

KEPT_QUALITY = 0.3
CONTEXT_TOKENS = 2048


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """The tokenizer file for lower-case words in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one, by inner product."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), asks=F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a model of all the others."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that weighs sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, size_weights(docs))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = default_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and report the records read back."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, written_at="2026-05-04T00:00:00Z")
    return read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEPT_QUALITY).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with those of edited and of other texts."""
    return fingerprint_report(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, per source, and what good or toxic documents go with it."""
    judged = judge_texts(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_interactions(judged.join(labels, "id", "left"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    pieces = fill_in_middle(read_table(spark, data_dir, "documents"))
    return restored_digests(restored_pieces(pieces)).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and exact token count of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = prefix_counts(sized, word_tokenizer()).withColumn("n_tokens", tokens_within(F.col("prefix_tokens")))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
