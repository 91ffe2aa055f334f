"""The corpus operators applied to the stored tables; each function takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm import (
    contamination, language, language_model, lexical_search, licence_scan, near_duplicates, neighbours, repeats, resampling, secret_scan,
    simhash, subwords, target_sampling,
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A document's fold: the checksum of its id modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies or near copies, by three-word shingles at a similarity of 0.85."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"), words=3, percent=85)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the text that they decode to."""
    return subwords.encode(_read(spark, tables_dir, "documents"), with_text=True).withColumn("n_tokens", F.size("token_ids"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, with the share of each item that they hold."""
    return contamination.contaminated(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, and the spans as ``kind:start:end``."""
    docs = _read(spark, tables_dir, "documents")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs.select("doc_id", "text"), model).drop("text")
    names = F.array(*map(F.lit, secret_scan.KINDS))
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(shown(base).cast("binary"), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = _read(spark, tables_dir, "documents")
    model = language.fit(docs.where(_remainder(4) != 2))
    return language.identify_languages(docs, model).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model of six of seven folds; ``held_out`` marks the seventh."""
    docs = _read(spark, tables_dir, "documents")
    return language_model.score_texts(docs, _remainder(7) != 2).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every vector whose id is divisible by 20."""
    return neighbours.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in strings of 200 bytes that occur more than once, and a digest of the rest."""
    return repeats.remove_repeats(_read(spark, tables_dir, "documents")).drop("kept")


def licences_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are, or hold on a line or paragraph of its own, a known licence text or notice."""
    return licence_scan.find_licences(_read(spark, tables_dir, "documents"), licence_scan.known_licences(spark))


def documents_like_good_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good and not toxic, as many as that label's share."""
    labels = _read(spark, tables_dir, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return resampling.resample(docs, resampling.log_ratios(resampling.target_texts(docs, labels.where(good)), docs), share)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words resemble those of the benchmark."""
    return target_sampling.draw_like(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), percent=10, longest=1)


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return lexical_search.search(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def documents_with_near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have nearly the same fingerprint of three-word runs."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"), words=3)
