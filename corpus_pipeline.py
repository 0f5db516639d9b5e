"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept and stored. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import near_duplicates, quality_outliers, queries, repeated_lines, sentencepiece_codec, source_mix
from loglens.operators.lineage import Intermediates


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps, by doc_id."""
    ids = verdicts.where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return _kept(docs, quality_outliers.quality_verdicts(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without lines that repeat earlier ones; documents of nothing else go."""
    left = repeated_lines.remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _kept(docs, near_duplicates.near_duplicate_groups(docs))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated towards the target weights of their sources, in random order."""
    return source_mix.mix_sources(docs).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document."""
    return sentencepiece_codec.encode_documents(docs, queries.model_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored in the checkpoint folder."""
    stored = Intermediates(spark)
    docs = spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
    before = None
    for _, stage in STAGES:
        docs = stored.save(stage(spark, docs, tables))
        if before is not None:
            stored.drop(before)
        before = docs
    return docs
