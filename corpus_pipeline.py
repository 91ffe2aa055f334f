"""Prepares the document table for language-model training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
tables' folder; its result is written as Parquet and read again for the next.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import contamination, language, near_duplicates, secret_scan, subwords
from casebook.session import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones teach."""
    return language.in_known_language(docs, language.fit(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies (five-word shingles, similarity 0.8), and one of rows that repeat id and text."""
    return near_duplicates.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind, and bring the lengths up to date."""
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    masked = found.withColumn("text", secret_scan.mask(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, token_ids, decoded``: every text as SentencePiece ids, and the text that they stand for."""
    return subwords.encode(docs, with_text=True)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", masked_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``; each stage's result stays in a new folder below the shared work folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
