"""From raw documents to token ids: quality filter, near-duplicate removal, source mix, encoding.

Each stage takes ``(spark, docs, data_dir)`` and returns a table.  The stages run
in order; each result is written as Parquet and read again as the next stage's
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.byte_pair import encode_texts
from taskpulse.llm.mixing import in_mixed_order, size_weights, with_written_place
from taskpulse.llm.near_duplicates import keep_one_of_each
from taskpulse.llm.quality import score_quality, train_quality_model
from taskpulse.llm.queries import KEPT_QUALITY, default_tokenizer
from taskpulse.llm.tables import stored
from taskpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, by a model of the labelled ones among them."""
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= KEPT_QUALITY).drop("_quality")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent or more of its five-word shingles."""
    return keep_one_of_each(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that weighs sources by the square root of their size."""
    return in_mixed_order(docs, size_weights(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids, as little-endian unsigned 32-bit integers, and ``mix_position``, their place in the mix."""
    return encode_texts(with_written_place(docs), default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_by_source),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a dataset folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
