"""The operators as jobs over a folder of tables (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (language_id, license_scan, main_text, near_duplicates, quality_outliers, repeated_lines,
                         repeated_passages, sentencepiece_codec, source_mix, url_filter, vector_search)

#: File name of the SentencePiece model in the tokenizer folder.
MODEL = "piece_bpe_32k.model"
#: Site rules that page URLs are judged by where a caller gives none.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(_table(spark, tables, "pages"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return vector_search.nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents repeated so that their sources take their target shares, in random order."""
    return source_mix.mix_sources(_table(spark, tables, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without its repeats of 20 words or more."""
    repeats = repeated_passages.remove_repeated_passages(_table(spark, tables, "documents"))
    return repeats.select("doc_id", "n_words", "n_removed", "kept_sha256")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without lines in repeated three-line windows."""
    return repeated_lines.remove_repeated_lines(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, by a model that a fifth of them is held out from."""
    docs = _table(spark, tables, "documents")
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(_table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece token ids of every document, checked both ways."""
    return sentencepiece_codec.encode_documents(_table(spark, tables, "documents"), model_path())


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return quality_outliers.quality_verdicts(_table(spark, tables, "documents"))


def page_url_verdicts(spark: SparkSession, tables: str, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Whether to allow or block the URL of every page."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), SITE_RULES if rules is None else rules)
