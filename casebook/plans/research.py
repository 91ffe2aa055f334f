"""Jobs that answer questions across the whole corpus: repeated findings, clusters, names, pages and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import clusters, features, findings, grounding, names, network, pages
from casebook.operators import replies as R
from casebook.session import run_dir
from casebook.sources import tables as tb
from casebook.sources.files import write_tables


def find_repeated_findings(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Every finding of the current summaries, with the number of other documents that have one like it."""
    return findings.repeated_findings(R.latest_summaries(tb.read_replies(spark, tables_dir)), min_share)


def check_summary_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which people and organisations of the current summaries occur in their document's text."""
    named = grounding.summary_names(R.latest_summaries(tb.read_replies(spark, tables_dir)))
    return grounding.names_in_texts(named, tb.read_documents(spark, tables_dir))


def cluster_documents(spark: SparkSession, tables_dir: str, k: int = 5, reports_dir: str | None = None) -> DataFrame:
    """The cluster of every successfully extracted document by its wording; each cluster's size and leading words are written as ``clusters``."""
    texts = clusters.words_of_longest_text(tb.read_documents(spark, tables_dir))
    found = clusters.cluster_by_wording(texts, k)
    clusters.describe_clusters(found).write.parquet(f"{reports_dir or run_dir(spark, 'cluster_documents')}/clusters")
    return found.select("file_name", "cluster")


def discover_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of capitalised words in the texts, with the number of documents and the dictionary entities that they match."""
    return names.names_with_documents(tb.read_documents(spark, tables_dir), tb.entity_patterns(spark, tables_dir))


def index_document_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every document with its length, redaction signal and entities."""
    return pages.page_index(tb.read_documents(spark, tables_dir), tb.redaction_terms(spark, tables_dir), tb.entity_patterns(spark, tables_dir))


def build_relationship_network(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One weighted network from all current relationship maps, written as ``edges`` and ``parties`` below ``target``; returns the edges."""
    out = target or run_dir(spark, "relationship_network")
    maps = R.latest_valid(tb.read_replies(spark, tables_dir), "relationships").select("file_name", "fields").persist()
    write_tables({"edges": network.relationship_edges(maps), "parties": network.party_types(maps)}, out)
    maps.unpersist()
    return spark.read.parquet(f"{out}/edges")


def build_case_dossier(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every document's role, length, redactions and entities beside what the model's current replies say of it, written to ``target``."""
    out = target or run_dir(spark, "case_dossier")
    docs = features.annotate(tb.read_documents(spark, tables_dir), tb.role_rules(spark, tables_dir), tb.redaction_terms(spark, tables_dir))
    known = features.with_entities(docs, tb.entity_patterns(spark, tables_dir)).select(
        "file_name", "document_category", "doc_role", "text_length_int", "redaction_signal", "entities"
    )
    replies = R.latest_of_tasks(tb.read_replies(spark, tables_dir), ["summary", "brief", "findings", "redaction"])
    known.distinct().join(replies, "file_name", "left").select(
        *known.columns,
        "summary.*",
        "brief.purpose",
        "brief.corpus_role",
        "findings.orientation",
        "findings.legal_significance",
        F.col("redaction.level").alias("redaction_level"),
        "redaction.limits_interpretation",
    ).write.parquet(out)
    return spark.read.parquet(out)
