"""Enrichment jobs: ask a language model about every successfully extracted document.

Each job renders prompts, long texts in several pieces, calls the model from the
executors, stores the raw replies once (calls are never repeated by later
actions) and parses the stored copy with the same strict checks as the
stored-reply jobs.  The client factory and model name are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import enrich as E
from casebook.operators import replies as R
from casebook.session import run_dir
from casebook.sources import files as io
from casebook.sources import tables as tb


def clip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successfully extracted documents with the first 2,000 characters of their text."""
    return E.clip_documents(tb.read_documents(spark, tables_dir))


CLIP_DOCUMENTS_SQL = """
SELECT file_name, document_category, substr(extracted_text, 1, 2000) AS clipped_text
FROM extracted_docs WHERE extraction_success = '1'
"""


def render_prompts(spark: SparkSession, tables_dir: str, task: str = "summary") -> DataFrame:
    """System and user messages for every clipped document."""
    return E.render_prompts(E.clip_documents(tb.read_documents(spark, tables_dir)), task)


def ask_model(
    spark: SparkSession,
    docs: DataFrame,
    task: str,
    client_factory: E.ClientFactory,
    model: str,
    replies_dir: str | None = None,
    max_parallel: int | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """One reply for every document, stored once and read back with reply ids.

    The model sees the whole text, in pieces if it is long, or in one request
    its first ``max_chars`` characters.  ``replies_dir`` must not exist yet.
    """
    if max_chars is None:
        replies = E.ask_about_whole_texts(docs, task, client_factory, model, run_dir(spark, f"pieces_{task}"), max_parallel)
    else:
        replies = E.model_inference(E.render_prompts(E.clip_documents(docs, max_chars), task), client_factory, model, max_parallel)
    target = replies_dir or run_dir(spark, f"replies_{task}")
    E.with_reply_ids(replies).write.parquet(target)
    return spark.read.parquet(target)


def model_inference(spark: SparkSession, tables_dir: str, client_factory: E.ClientFactory, model: str, task: str = "summary") -> DataFrame:
    """Raw replies (text or per-row error) for every successfully extracted document."""
    return ask_model(spark, tb.read_documents(spark, tables_dir), task, client_factory, model, max_chars=E.MAX_CHARS)


def summarize_documents(
    spark: SparkSession, tables_dir: str, client_factory: E.ClientFactory, model: str, out_dir: str | None = None
) -> DataFrame:
    """Structured summaries of every extracted document, written as JSON Lines and read back."""
    replies = ask_model(spark, tb.read_documents(spark, tables_dir), "summary", client_factory, model)
    records = R.summary_records(R.latest_summaries(replies))
    target = out_dir or run_dir(spark, "summaries_jsonl")
    io.write_summaries_jsonl(records, target)
    return io.read_summaries_jsonl(spark, target)


def _parsed(spark: SparkSession, tables_dir: str, task: str, client_factory: E.ClientFactory, model: str) -> DataFrame:
    replies = ask_model(spark, tb.read_documents(spark, tables_dir), task, client_factory, model)
    return R.parse_task(replies, task, ["reply_id", "file_name", "document_category"])


def brief_documents(spark: SparkSession, tables_dir: str, client_factory: E.ClientFactory, model: str) -> DataFrame:
    """Per document: type, central people and organisations, purpose, findings and corpus role."""
    return _parsed(spark, tables_dir, "brief", client_factory, model)


def map_relationships(spark: SparkSession, tables_dir: str, client_factory: E.ClientFactory, model: str) -> DataFrame:
    """Per document: typed entities and evidence-graded relationship edges, one row per edge."""
    replies = ask_model(spark, tb.read_documents(spark, tables_dir), "relationships", client_factory, model)
    edges = R.explode_valid(replies, "relationships", "edges", "edge_index", None, ["reply_id", "file_name"])
    return edges.select(
        "reply_id",
        "file_name",
        F.col("edge_index").cast("int").alias("edge_index"),
        F.col("_item.source").alias("source"),
        F.col("_item.target").alias("target"),
        F.col("_item.relationship").alias("relationship"),
        F.col("_item.evidence_strength").alias("evidence_strength"),
    )


def assess_findings(spark: SparkSession, tables_dir: str, client_factory: E.ClientFactory, model: str) -> DataFrame:
    """Per document: claims, legal significance, orientation, assumptions and evidence."""
    return _parsed(spark, tables_dir, "findings", client_factory, model)


def assess_redactions(spark: SparkSession, tables_dir: str, client_factory: E.ClientFactory, model: str) -> DataFrame:
    """Per document: redaction level, withheld kinds, what they hide, effect on interpretation."""
    return _parsed(spark, tables_dir, "redaction", client_factory, model)


def synthesize_corpus(
    spark: SparkSession,
    tables_dir: str,
    client_factory: E.ClientFactory,
    model: str,
    fan_in: int = 20,
) -> DataFrame:
    """One corpus synthesis reduced from every document's current summary.

    Items are the current summaries (as JSON) ordered by file name; they are
    reduced level by level in groups of at most ``fan_in``.  Returns the final
    reply parsed into the synthesis fields, with the level count.
    """
    latest = R.latest_summaries(tb.read_replies(spark, tables_dir))
    fields = [c for c in latest.columns if c not in ("reply_id", "received_at")]
    items = latest.select(F.col("file_name").alias("key"), F.to_json(F.struct(*fields)).alias("text"))
    final = E.synthesize(items, client_factory, model, run_dir(spark, "synthesis"), fan_in=fan_in)
    parsed = R.parse_task(
        final.withColumn("reply_id", F.lit(0).cast("long")), "synthesis", ["reply_id", "requested_at", "level", "inputs"]
    )
    return parsed.select(
        "level",
        "inputs",
        "requested_at",
        "clusters",
        "role_contrasts",
        "repeated_findings",
        "audiences",
        "redaction_patterns",
        "insights",
        "error",
    )
