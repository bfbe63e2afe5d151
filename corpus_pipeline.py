"""From raw documents to packed training sequences, in five stages.

Each stage works on the whole output of the one before, which is written as Parquet
and read back. All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume.llm import language, neardup, packing, passages, pii
from plume.llm.tables import staged, table

# A document whose words are told apart no better than this has no clear language.
LEAST_SHARE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    found = language.identify_languages(docs, language.fit_language_field(docs))
    clear = found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE))
    return docs.join(clear.select("doc_id"), "doc_id", "left_semi")


def one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(neardup.near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


def unshared_text(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds too."""
    return passages.without_passages(docs, passages.shared_passages(docs))


def no_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.redact_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pack all texts; no sequence has two documents of a source or equal texts."""
    return packing.pack_documents(docs.withColumn("cluster", F.xxhash64(F.lower("text"))))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("shared passages", unshared_text),
    ("personal data", no_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``table_dir``."""
    docs = table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
