"""Turns raw documents into training sequences.

Poor documents go, one of each group of near-duplicates stays, documents that hold benchmark
items go, secrets are blanked, and what is left is packed into sequences. Every stage reads
what the one before kept, as a stored table, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import bin_search, decontamination, quality, secrets, simhash
from fleetpulse.llm.queries import SEQUENCE_END, TOKENIZER
from fleetpulse.session import new_work_folder
from fleetpulse.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blanks the secrets in the texts and counts their characters anew."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assigns every piece of every document to a training sequence."""
    return bin_search.pack_by_search(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), SEQUENCE_END)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``tables_dir``; returns the packed pieces."""
    folder = new_work_folder(spark, "pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
