"""The text operators applied to a folder of tables.

Each job takes a session and ``table_dir``, which holds ``documents``,
``embeddings`` and ``labels`` as Parquet, and works on every row and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from plume.llm import bpe, clusters, language, licenses, likelihood, neardup
from plume.llm import packing, passages, pii, quality, rules, vectors
from plume.llm.tables import staged, table
from plume.llm.words import bucket

TOKENIZER = "byte_bpe_50k.json"
PIECES = "byte_bpe_multi_50k.tiktoken"


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's language. Every fifth one is held out of learning."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    field = language.fit_language_field(docs.filter(bucket("doc_id", 5) != 0))
    found = language.identify_languages(docs, field)
    return found.select(
        "doc_id", (bucket("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "n_switches"
    )


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.find_personal_data(table(spark, table_dir, "documents"))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's quality score. Every third one is held out of learning."""
    x = staged(quality.document_statistics(table(spark, table_dir, "documents")), "text-statistics")
    labels = table(spark, table_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_discriminant(x.filter(bucket("doc_id", 3) != 1).join(labels, "doc_id"))
    scores = quality.score_quality(x, model)
    return scores.select("doc_id", (bucket("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth one."""
    rows = table(spark, table_dir, "embeddings").select("vec_id", "embedding")
    return vectors.nearest_vectors(rows, rows.filter("vec_id % 100 = 0"))


def text_likelihoods(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's log probability. Every tenth one is held out of learning."""
    docs = table(spark, table_dir, "documents").withColumn("learns", bucket("doc_id", 10) != 0)
    pieces = likelihood.read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES))
    held_out = (bucket("doc_id", 10) == 0).alias("held_out")
    found = likelihood.document_likelihoods(docs.select("doc_id", "text", "learns"), pieces)
    return found.select("doc_id", held_out, *found.columns[1:])


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles."""
    return neardup.near_duplicates(table(spark, table_dir, "documents"), width=2)


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    return passages.shared_passages(table(spark, table_dir, "documents"))


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into training sequences. Near copies, by two-word
    shingles in lower case, form a duplicate cluster."""
    docs = table(spark, table_dir, "documents").select("doc_id", "text", "source")
    groups = neardup.near_duplicates(docs.withColumn("text", F.lower("text")), width=2)
    clusters = groups.select("doc_id", F.col("component_id").alias("cluster"))
    return packing.pack_documents(docs, clusters=clusters)


def quality_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's measures and the verdict of the quality rules."""
    return rules.quality_verdicts(table(spark, table_dir, "documents"))


def token_digests(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded into tokens and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.encode_documents(table(spark, table_dir, "documents"), os.path.join(folder, TOKENIZER))


def embedding_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every embedding's cluster, of forty."""
    return clusters.cluster_vectors(table(spark, table_dir, "embeddings"))


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's licenses: where license phrases stand, their labels, and
    those of all notices found. The score is the largest share of a notice found."""
    found = licenses.license_scans(table(spark, table_dir, "documents"))
    phrases = F.filter("found", lambda x: x["phrase"] & x["label"].isin([p.label for p in licenses.PHRASES]))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda x: x["label"]))), ",")

    starts = F.transform(phrases, lambda x: x["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )
