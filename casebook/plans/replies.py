"""Jobs over stored language-model replies: parsing, current answers and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import replies as RF
from casebook.functions.text import flag_is_one
from casebook.operators import content as C
from casebook.operators import replies as R
from casebook.session import run_dir
from casebook.sources import tables as tb
from casebook.sources.files import read_summaries_jsonl, write_summaries_jsonl


def parse_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summary reply parsed into its five fields; bad replies keep their row and an error."""
    return R.parse_task(tb.read_replies(spark, tables_dir), "summary", ["reply_id", "file_name", "document_category"])


def parse_briefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document brief replies: type, people, organisations, purpose, typed findings, corpus role."""
    parsed = R.parse_task(tb.read_replies(spark, tables_dir), "brief", ["reply_id", "file_name"])
    return parsed.select(
        "reply_id", "file_name", "document_type", "people", "organizations", "purpose", "findings", "corpus_role", "error"
    )


def parse_relationship_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed edge of every valid relationship-map reply."""
    edges = R.explode_valid(tb.read_replies(spark, tables_dir), "relationships", "edges", "edge_index", None, ["reply_id", "file_name"])
    return edges.select(
        "reply_id",
        "file_name",
        F.col("edge_index").cast("int").alias("edge_index"),
        F.col("_item.source").alias("source"),
        F.col("_item.target").alias("target"),
        F.col("_item.relationship").alias("relationship"),
        F.col("_item.evidence_strength").alias("evidence_strength"),
    )


def parse_relationship_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed entity of every valid relationship-map reply, also those that no edge names."""
    entities = R.explode_valid(tb.read_replies(spark, tables_dir), "relationships", "entities", "entity_index", None, ["reply_id", "file_name"])
    return entities.select(
        "reply_id",
        "file_name",
        F.col("entity_index").cast("int").alias("entity_index"),
        F.col("_item.name").alias("name"),
        F.col("_item.type").alias("type"),
    )


def parse_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per core claim of every valid findings reply, with orientation and significance."""
    claims = R.explode_valid(tb.read_replies(spark, tables_dir), "findings", "claims", "claim_index", "claim", ["reply_id", "file_name"])
    return claims.select(
        "reply_id",
        "file_name",
        F.col("claim_index").cast("int").alias("claim_index"),
        "claim",
        F.col("fields.orientation").alias("orientation"),
        F.col("fields.legal_significance").alias("legal_significance"),
    )


def parse_redaction_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redaction assessment replies: level, withheld kinds, what they hide, effect on reading."""
    parsed = R.parse_task(tb.read_replies(spark, tables_dir), "redaction", ["reply_id", "file_name"])
    return parsed.select(
        "reply_id", "file_name", "level", "information_types", "mostly_hides", "limits_interpretation", "error"
    )


def parse_synthesis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-document synthesis replies parsed into their six fields."""
    return R.parse_task(tb.read_replies(spark, tables_dir), "synthesis", ["reply_id", "requested_at"])


def latest_summary_per_document(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Each document's current summary, merged into the summaries table keyed by file name.

    Newer valid replies replace older ones; invalid and errored replies never
    replace a valid one.  Returns the table after the merge.
    """
    from casebook.streaming.replies import current_summaries, merge_summaries

    root = table_root or run_dir(spark, "summaries")
    merge_summaries(tb.read_replies(spark, tables_dir), root)
    return current_summaries(spark, root)


def write_summaries_jsonl_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each document's current summary as JSON Lines and return the records read back."""
    target = out_dir or run_dir(spark, "summaries_jsonl")
    records = R.summary_records(R.latest_summaries(tb.read_replies(spark, tables_dir)))
    write_summaries_jsonl(records, target)
    return read_summaries_jsonl(spark, target)


def reply_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task and model: requests, deliveries, client errors, invalid and valid replies."""
    return R.error_report(tb.read_replies(spark, tables_dir))


def reply_retry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and task: requests, usable answers, first request and last reply."""
    return R.retry_counts(tb.read_replies(spark, tables_dir))


def people_mention_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People named in current summaries, normalised, with the number of documents naming them."""
    return R.people_mentions(R.latest_summaries(tb.read_replies(spark, tables_dir)))


def summary_people_vs_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person entity: documents where the current summary and the dictionary agree or disagree on them."""
    return R.people_vs_dictionary(
        R.latest_summaries(tb.read_replies(spark, tables_dir)),
        tb.read_documents(spark, tables_dir),
        tb.entity_patterns(spark, tables_dir),
    )


def summary_organizations_vs_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation entity: documents where the current summary and the dictionary agree or disagree on them."""
    return R.organizations_vs_dictionary(
        R.latest_summaries(tb.read_replies(spark, tables_dir)),
        tb.read_documents(spark, tables_dir),
        tb.entity_patterns(spark, tables_dir),
    )


def summary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successfully extracted documents with their summary requests and whether one is valid."""
    docs = tb.read_documents(spark, tables_dir)
    done = docs.where(flag_is_one(docs, "extraction_success")).select("file_name").distinct()
    replies = tb.read_replies(spark, tables_dir).where(F.col("task") == F.lit("summary"))
    per_reply = R.reply_states(replies)
    per_file = per_reply.where(F.col("file_name").isNotNull()).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("summary_requests"),
        F.max(F.col("state") == F.lit(RF.VALID)).alias("has_valid_summary"),
        F.max("requested_at").alias("last_requested_at"),
    )
    joined = done.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        F.coalesce(F.col("summary_requests"), F.lit(0)).cast("long").alias("summary_requests"),
        F.coalesce(F.col("has_valid_summary"), F.lit(False)).alias("has_valid_summary"),
        "last_requested_at",
    )


def approx_reply_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile reply latency per task and model."""
    return R.latency_quantiles(tb.read_replies(spark, tables_dir))


def redaction_signal_vs_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model redaction level per document against the signal counted in its text."""
    replies = tb.read_replies(spark, tables_dir)
    levels = R.latest_valid(replies, "redaction").select("file_name", R.normalised_level(F.col("fields.level")).alias("level"))
    asked = replies.where(F.col("task") == F.lit("redaction")).select("file_name").distinct()
    docs = tb.read_documents(spark, tables_dir).join(asked, "file_name", "left_semi")
    signals = C.file_signals(docs, tb.redaction_terms(spark, tables_dir))
    joined = levels.join(signals, "file_name")
    return joined.groupBy("level").agg(
        F.count(F.lit(1)).alias("doc_count"), F.avg("computed_signal").alias("avg_signal")
    )


REPLY_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT task, model, reply_id,
                  (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS latency FROM model_replies)
SELECT task, model, count(*) AS requests,
       quantile_disc(latency, 0.5) AS p50_seconds, quantile_disc(latency, 0.95) AS p95_seconds
FROM r GROUP BY task, model
"""


def relationship_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of named parties across every document's relationship edges.

    Names are normalised (outer white space stripped, inner runs collapsed,
    lower-cased); edges with an empty end are dropped, and an edge from a name
    to itself only adds the node.
    """
    from casebook.functions.text import normalise_name
    from casebook.operators import graph as G

    edges = parse_relationship_edges(spark, tables_dir).select(
        normalise_name(F.col("source")).alias("src"), normalise_name(F.col("target")).alias("dst")
    )
    usable = edges.where((F.col("src") != F.lit("")) & (F.col("dst") != F.lit("")))
    return G.connected_components(None, usable).select("node", "component", "component_size")
