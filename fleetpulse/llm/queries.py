"""The operators of this package applied to whole tables of documents and pages.

Each function takes the session and the folder that holds one Parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import bin_search, class_model, decontamination, html_text, language, licenses, packing, quality, rule_ensemble, secrets, simhash
from fleetpulse.sources.tables import table_path


#: The tokenizer file, in the folder named by TOKENIZER_DIR, and its end-of-text id.
TOKENIZER, END_OF_TEXT = "word_bpe_49k.json", 49407
#: The end id of the sequence assignment.
SEQUENCE_END = 1


def _tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=4, distance=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and whether all rules keep it."""
    return quality.quality_report(_documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return decontamination.contaminated(_documents(spark, tables_dir), benchmark)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: counts, a digest of the base spans and all spans."""
    return secrets.secret_report(_documents(spark, tables_dir))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed binary token ids, with piece ends and position resets."""
    return packing.pack_documents(_documents(spark, tables_dir), _tokenizer_path(), END_OF_TEXT)


def sequence_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return bin_search.pack_by_search(_documents(spark, tables_dir), _tokenizer_path(), SEQUENCE_END)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(spark.read.parquet(table_path(tables_dir, "pages")))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.find_licenses(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    return language.document_languages(_documents(spark, tables_dir))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document by word counts and by the class model."""
    return class_model.score_documents(_documents(spark, tables_dir))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of good quality, by weighted rules learned from ``labels``."""
    return rule_ensemble.score_quality(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))
