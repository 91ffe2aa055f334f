"""Content-analysis jobs: roles, redaction markers and dictionary entities.

Rules are read from their small tables, compiled into column expressions
and applied in one projection over the document scan.  The text column is
read by the scan but never shuffled: every job aggregates or ranks the short
columns the projection derives from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.operators import content as C
from casebook.operators import entities as E
from casebook.operators import features as feat
from casebook.operators import graph as G
from casebook.plans import sqlparts as S
from casebook.session import run_dir
from casebook.sources.files import write_tables
from casebook.sources import tables as tb
from casebook.sources.tables import read_documents, read_table


def annotated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document rows with ``text_length_int``, ``doc_role`` and the redaction counts."""
    docs = read_documents(spark, tables_dir)
    return feat.annotate(docs, tb.role_rules(spark, tables_dir), tb.redaction_terms(spark, tables_dir))


def role_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role: how many documents, how long and how heavily marked on average."""
    return C.role_summary(annotated_documents(spark, tables_dir))


ROLE_SUMMARY_SQL = f"""
WITH a AS (
  SELECT {S.role()} AS doc_role, {S.length('d.text_length_chars')} AS len, {S.signal()} AS sig
  FROM extracted_docs d)
SELECT doc_role, count(*) AS doc_count, avg(len) AS avg_length, avg(sig) AS avg_redaction_signal
FROM a GROUP BY doc_role
"""


def redaction_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty rows with the highest redaction signal, with role and length."""
    return C.redaction_ranking(annotated_documents(spark, tables_dir))


REDACTION_RANKING_SQL = f"""
SELECT d.file_name, d.document_category, {S.role()} AS doc_role,
       {S.length('d.text_length_chars')} AS text_length_int, {S.signal()} AS redaction_signal
FROM extracted_docs d
ORDER BY redaction_signal DESC, file_name ASC NULLS FIRST, document_category ASC NULLS FIRST
LIMIT 20
"""


def analyze_case_content(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Per-document annotation, with the four content reports written beside it.

    The annotation (short columns only, including the entity flags) is
    computed in one pass over the text and persisted; the role summary,
    redaction ranking, entity co-occurrence and longest-document reports are
    all derived from that copy and written to ``reports_dir``.
    """
    docs = read_documents(spark, tables_dir)
    patterns = tb.entity_patterns(spark, tables_dir)
    pairs = tb.entity_pairs(spark, tables_dir)
    annotated = feat.annotate(docs, tb.role_rules(spark, tables_dir), tb.redaction_terms(spark, tables_dir))
    annotated = feat.with_entity_flags(annotated, patterns, prefix="has_")
    keep = [c for c in annotated.columns if c not in tb.DOCUMENT_COLUMNS and c != "text_lower"]
    narrow = annotated.select("file_name", "document_category", *keep).persist(StorageLevel.MEMORY_AND_DISK)
    target = reports_dir or run_dir(spark, "analyze_case_content")
    longest = narrow.select("file_name", "document_category", "text_length_int").orderBy(
        F.col("text_length_int").desc_nulls_last(),
        F.col("file_name").asc_nulls_first(),
        F.col("document_category").asc_nulls_first(),
    ).limit(20)
    write_tables(
        {
            "annotated_documents": C.case_content(narrow),
            "role_summary": C.role_summary(narrow),
            "redaction_ranking": C.redaction_ranking(narrow),
            "entity_cooccurrence": E.chosen_pair_counts(narrow, patterns, pairs),
            "longest_documents": longest,
        },
        target,
    )
    narrow.unpersist()
    return spark.read.parquet(f"{target}/annotated_documents")


ANALYZE_CASE_CONTENT_SQL = f"""
SELECT d.file_name, d.document_category, {S.role()} AS doc_role,
       {S.length('d.text_length_chars')} AS text_length_int,
       COALESCE((SELECT SUM((length(d.extracted_text) - length(replace(d.extracted_text, t.term, ''))) // length(t.term))
                 FROM redaction_terms t WHERE t.kind = 'glyph'), 0) AS black_box_count,
       COALESCE((SELECT SUM((length(lower(d.extracted_text)) - length(replace(lower(d.extracted_text), t.term, ''))) // length(t.term))
                 FROM redaction_terms t WHERE t.kind <> 'glyph'), 0) AS redaction_word_hits,
       {S.signal()} AS redaction_signal
FROM extracted_docs d
"""


def entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents mentioning both entities of each chosen pair."""
    docs = read_documents(spark, tables_dir)
    return E.entity_cooccurrence(docs, tb.entity_patterns(spark, tables_dir), tb.entity_pairs(spark, tables_dir))


_PRESENT_SQL = """
numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, extracted_text FROM extracted_docs),
present AS MATERIALIZED (
  SELECT d.rid, p.entity FROM numbered d, entity_patterns p
  WHERE d.extracted_text IS NOT NULL AND regexp_matches(lower(d.extracted_text), p.pattern))
"""

ENTITY_COOCCURRENCE_SQL = f"""
WITH {_PRESENT_SQL}
SELECT q.entity_a, q.entity_b,
       (SELECT count(*) FROM (SELECT a.rid FROM present a JOIN present b ON a.rid = b.rid
                              WHERE a.entity = q.entity_a AND b.entity = q.entity_b)) AS doc_count
FROM entity_pairs q
"""


def document_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document row's dictionary entities, one row per entity present."""
    return E.document_entities(read_documents(spark, tables_dir), tb.entity_patterns(spark, tables_dir))


DOCUMENT_ENTITIES_SQL = """
SELECT d.file_name, p.entity FROM extracted_docs d, entity_patterns p
WHERE d.extracted_text IS NOT NULL AND regexp_matches(lower(d.extracted_text), p.pattern)
"""


def entity_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dictionary entity: documents mentioning it and their share of the corpus."""
    return E.entity_document_frequency(read_documents(spark, tables_dir), tb.entity_patterns(spark, tables_dir))


ENTITY_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_PRESENT_SQL}, n AS (SELECT count(*) AS total FROM extracted_docs)
SELECT p.entity, p.kind, (SELECT count(*) FROM present x WHERE x.entity = p.entity) AS doc_count,
       CASE WHEN n.total = 0 THEN NULL ELSE (SELECT count(*) FROM present x WHERE x.entity = p.entity) / n.total END AS doc_share
FROM entity_patterns p, n
"""


def entity_cooccurrence_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted co-occurrence edge list over every pair of dictionary entities."""
    return E.pair_counts(read_documents(spark, tables_dir), tb.entity_patterns(spark, tables_dir))


ENTITY_COOCCURRENCE_ALL_PAIRS_SQL = f"""
WITH {_PRESENT_SQL}
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS doc_count
FROM present a JOIN present b ON a.rid = b.rid AND a.entity < b.entity
GROUP BY a.entity, b.entity
"""


def entity_prevalence_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each entity appears within each document role."""
    return E.entity_prevalence_by_role(
        read_documents(spark, tables_dir), tb.role_rules(spark, tables_dir), tb.entity_patterns(spark, tables_dir)
    )


ENTITY_PREVALENCE_BY_ROLE_SQL = f"""
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rid, {S.role()} AS doc_role, d.extracted_text FROM extracted_docs d),
totals AS (SELECT doc_role, count(*) AS n FROM r GROUP BY doc_role),
present AS (SELECT r.rid, r.doc_role, p.entity FROM r, entity_patterns p
            WHERE r.extracted_text IS NOT NULL AND regexp_matches(lower(r.extracted_text), p.pattern))
SELECT present.doc_role, entity, count(*) AS doc_count, count(*) / any_value(totals.n) AS role_share
FROM present JOIN totals USING (doc_role) GROUP BY present.doc_role, entity
"""


def entity_role_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role and entity: share of the role's rows, share of all rows, and their ratio (lift)."""
    return E.entity_role_lift(
        read_documents(spark, tables_dir), tb.role_rules(spark, tables_dir), tb.entity_patterns(spark, tables_dir)
    )


ENTITY_ROLE_LIFT_SQL = f"""
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rid, {S.role()} AS doc_role, d.extracted_text FROM extracted_docs d),
totals AS (SELECT doc_role, count(*) AS n FROM r GROUP BY doc_role),
present AS MATERIALIZED (SELECT r.rid, r.doc_role, p.entity FROM r, entity_patterns p
            WHERE r.extracted_text IS NOT NULL AND regexp_matches(lower(r.extracted_text), p.pattern)),
ent AS (SELECT entity, count(*) AS n FROM present GROUP BY entity),
alln AS (SELECT count(*) AS n FROM r),
g AS (SELECT present.doc_role, present.entity, count(*) AS doc_count, count(*) / any_value(totals.n) AS role_share,
             any_value(ent.n) / any_value(alln.n) AS corpus_share
      FROM present JOIN totals USING (doc_role) JOIN ent USING (entity), alln GROUP BY present.doc_role, present.entity)
SELECT doc_role, entity, doc_count, role_share, corpus_share, role_share / corpus_share AS lift FROM g
"""


def entity_redaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: rows mentioning it and how heavily they are redaction-marked, against the corpus mean."""
    return E.entity_redaction_profile(
        read_documents(spark, tables_dir), tb.redaction_terms(spark, tables_dir), tb.entity_patterns(spark, tables_dir)
    )


ENTITY_REDACTION_PROFILE_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, d.extracted_text, {S.signal()} AS sig FROM extracted_docs d),
present AS MATERIALIZED (SELECT n.rid, n.sig, p.entity FROM numbered n, entity_patterns p
                         WHERE n.extracted_text IS NOT NULL AND regexp_matches(lower(n.extracted_text), p.pattern)),
corpus AS (SELECT avg(sig) AS a FROM numbered)
SELECT p.entity, p.kind, count(x.rid) AS doc_count, count(x.rid) FILTER (WHERE x.sig > 0) AS docs_with_markers,
       avg(x.sig) AS avg_signal, max(x.sig) AS max_signal, any_value(corpus.a) AS corpus_avg_signal,
       CASE WHEN any_value(corpus.a) > 0 THEN avg(x.sig) / any_value(corpus.a) END AS signal_ratio
FROM entity_patterns p LEFT JOIN present x ON x.entity = p.entity, corpus
GROUP BY p.entity, p.kind
"""


def entity_pairs_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role: documents holding each pair of dictionary entities, and their share of the role."""
    return E.entity_pairs_by_role(
        read_documents(spark, tables_dir), tb.role_rules(spark, tables_dir), tb.entity_patterns(spark, tables_dir)
    )


ENTITY_PAIRS_BY_ROLE_SQL = f"""
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rid, {S.role()} AS doc_role, d.extracted_text FROM extracted_docs d),
totals AS (SELECT doc_role, count(*) AS n FROM r GROUP BY doc_role),
present AS MATERIALIZED (SELECT r.rid, r.doc_role, p.entity FROM r, entity_patterns p
            WHERE r.extracted_text IS NOT NULL AND regexp_matches(lower(r.extracted_text), p.pattern))
SELECT a.doc_role, a.entity AS entity_a, b.entity AS entity_b, count(*) AS doc_count, count(*) / any_value(totals.n) AS role_share
FROM present a JOIN present b ON a.rid = b.rid AND a.entity < b.entity JOIN totals ON totals.doc_role = a.doc_role
GROUP BY a.doc_role, a.entity, b.entity
"""


def role_redaction_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per role: redaction signal of its rows against all other rows, with Welch's t statistic."""
    return C.role_redaction_contrast(
        read_documents(spark, tables_dir), tb.role_rules(spark, tables_dir), tb.redaction_terms(spark, tables_dir)
    )


ROLE_REDACTION_CONTRAST_SQL = f"""
WITH s AS MATERIALIZED (SELECT {S.role()} AS doc_role, CAST({S.signal()} AS DOUBLE) AS sig FROM extracted_docs d),
g AS (SELECT r.doc_role,
             (SELECT count(*) FROM s WHERE s.doc_role = r.doc_role) AS n,
             (SELECT avg(sig) FROM s WHERE s.doc_role = r.doc_role) AS mean,
             (SELECT var_samp(sig) FROM s WHERE s.doc_role = r.doc_role) AS var,
             (SELECT count(*) FROM s WHERE s.doc_role <> r.doc_role) AS rest_n,
             (SELECT avg(sig) FROM s WHERE s.doc_role <> r.doc_role) AS rest_mean,
             (SELECT var_samp(sig) FROM s WHERE s.doc_role <> r.doc_role) AS rest_var
      FROM (SELECT DISTINCT doc_role FROM s) r)
SELECT doc_role, n AS doc_count, mean AS avg_signal, sqrt(var) AS stddev_signal, rest_n AS rest_count,
       rest_mean AS rest_avg_signal, sqrt(rest_var) AS rest_stddev_signal,
       CASE WHEN var / n + rest_var / rest_n > 0 THEN (mean - rest_mean) / sqrt(var / n + rest_var / rest_n) END AS welch_t
FROM g
"""


def role_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (assigned role, stored category), to audit the role rules."""
    return C.role_category_matrix(read_documents(spark, tables_dir), tb.role_rules(spark, tables_dir))


ROLE_CATEGORY_MATRIX_SQL = f"""
SELECT doc_role, document_category, count(*) AS doc_count
FROM (SELECT {S.role()} AS doc_role, d.document_category FROM extracted_docs d)
GROUP BY doc_role, document_category
"""


def redaction_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: rows, rows carrying markers, and the total, mean and peak signal."""
    return C.redaction_by_category(read_documents(spark, tables_dir), tb.redaction_terms(spark, tables_dir))


REDACTION_BY_CATEGORY_SQL = f"""
WITH s AS (SELECT d.document_category, {S.signal()} AS sig FROM extracted_docs d)
SELECT document_category, count(*) AS doc_count, count(*) FILTER (WHERE sig > 0) AS docs_marked,
       CAST(sum(sig) AS BIGINT) AS total_signal, avg(sig) AS avg_signal, CAST(max(sig) AS INTEGER) AS max_signal
FROM s GROUP BY document_category
"""


def score_override_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-kept score overrides against the signal counted in the text.

    The overrides are joined to one computed signal per file name (a
    pre-aggregated side), so a file listed many times never multiplies rows.
    """
    scores = read_table(spark, tables_dir, "redaction_scores").select("file_name", "redaction_signal")
    scored = read_documents(spark, tables_dir).join(scores.select("file_name"), "file_name", "left_semi")
    signals = C.file_signals(scored, tb.redaction_terms(spark, tables_dir))
    joined = scores.join(signals, "file_name", "left")
    return joined.select(
        "file_name",
        F.col("redaction_signal").cast("int").alias("override_signal"),
        F.col("computed_signal").cast("int").alias("computed_signal"),
        F.when(F.col("computed_signal").isNull(), F.lit("stale"))
        .when(F.col("computed_signal") == F.col("redaction_signal"), F.lit("match"))
        .otherwise(F.lit("differs"))
        .alias("status"),
    )


SCORE_OVERRIDE_AUDIT_SQL = f"""
WITH s AS (SELECT d.file_name, max({S.signal()}) AS computed_signal FROM extracted_docs d GROUP BY d.file_name)
SELECT r.file_name, r.redaction_signal AS override_signal, CAST(s.computed_signal AS INTEGER) AS computed_signal,
       CASE WHEN s.computed_signal IS NULL THEN 'stale' WHEN s.computed_signal = r.redaction_signal THEN 'match'
            ELSE 'differs' END AS status
FROM redaction_scores r LEFT JOIN s ON r.file_name = s.file_name
"""


def _present_for_graph(spark: SparkSession, tables_dir: str):
    docs = read_documents(spark, tables_dir)
    patterns = tb.entity_patterns(spark, tables_dir)
    return docs, patterns


def entity_network_components(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Connected clusters of dictionary entities in the co-occurrence network.

    Two entities are linked when the documents naming both reach
    ``min_share`` of all rows.
    """
    docs, patterns = _present_for_graph(spark, tables_dir)
    nodes = E.patterns_frame(spark, patterns).select(F.col("entity").alias("node"))
    counts = E.pair_counts(docs, patterns, with_total=True)
    edges = counts.where(F.col("doc_count") >= F.lit(min_share) * F.col("total")).select(
        F.col("entity_a").alias("src"), F.col("entity_b").alias("dst")
    )
    # The dictionary is size-checked, so the graph's size is known before it is built.
    k = len(patterns)
    components = G.connected_components(nodes, edges, max_nodes=k, max_edges=k * (k - 1) // 2)
    return components.select(F.col("node").alias("entity"), "component", "component_size")


def entity_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centrality of each dictionary entity in the weighted co-occurrence network."""
    docs, patterns = _present_for_graph(spark, tables_dir)
    nodes = E.patterns_frame(spark, patterns).select(F.col("entity").alias("node"))
    counts = E.pair_counts(docs, patterns)
    edges = counts.select(
        F.col("entity_a").alias("src"), F.col("entity_b").alias("dst"), F.col("doc_count").cast("double").alias("weight")
    )
    ranks = G.pagerank(nodes, edges, undirected=True, max_nodes=len(patterns))
    return ranks.select(F.col("node").alias("entity"), "rank")


def export_chart_data(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Chart table of file, category, integer length and redaction signal, exported as one headed CSV.

    The document table is registered in the catalog (an external table over
    its Parquet files, no copy) and read by that name.  The signal is the
    hand-kept override for the exact file name, 0 when there is none; the
    override table is joined as the small side (Spark broadcasts it from its
    file-size statistics when it is small, and sort-merges otherwise).
    """
    from casebook.sources.files import documents_table_name, register_catalog_table, single_csv_sink

    path = tb.table_path(tables_dir, "extracted_docs")
    docs = register_catalog_table(spark, catalog_name or documents_table_name(path), path)
    scores = read_table(spark, tables_dir, "redaction_scores").select("file_name", F.col("redaction_signal").alias("_score"))
    chart = (
        feat.with_length(docs.select("file_name", "document_category", "text_length_chars"))
        .join(scores, "file_name", "left")
        .select(
            "file_name",
            "document_category",
            "text_length_int",
            F.coalesce(F.col("_score"), F.lit(0)).cast("int").alias("redaction_signal"),
        )
    )
    single_csv_sink(chart, out_dir or run_dir(spark, "chart_export"))
    return chart


EXPORT_CHART_DATA_SQL = f"""
SELECT d.file_name, d.document_category, {S.length('d.text_length_chars')} AS text_length_int,
       COALESCE(s.redaction_signal, 0) AS redaction_signal
FROM extracted_docs d LEFT JOIN redaction_scores s ON s.file_name = d.file_name
"""


def entity_mentions_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and dictionary entity: documents mentioning it and their share of the batch's rows.

    Shows how coverage of each party shifts between loads.  Every row of the
    document table counts, repeats included; entities absent from a batch
    give no row.
    """
    docs = read_documents(spark, tables_dir)
    patterns = tb.entity_patterns(spark, tables_dir)
    present = feat.with_entities(docs.select("dataset_id", "extracted_text"), patterns)
    counts = E.with_total_marker(present, "dataset_id").groupBy("dataset_id", "entity").agg(
        F.count(F.lit(1)).alias("doc_count")
    )
    batch_total = F.max(F.when(F.col("entity").isNull(), F.col("doc_count"))).over(Window.partitionBy("dataset_id"))
    shared = counts.withColumn("_rows", batch_total).where(F.col("entity").isNotNull())
    return shared.select("dataset_id", "entity", "doc_count", (F.col("doc_count") / F.col("_rows")).alias("batch_share"))


ENTITY_MENTIONS_BY_DATASET_SQL = """
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS rid, dataset_id, extracted_text FROM extracted_docs),
totals AS (SELECT dataset_id, count(*) AS n FROM numbered GROUP BY dataset_id),
present AS (SELECT d.rid, d.dataset_id, p.entity FROM numbered d, entity_patterns p
            WHERE d.extracted_text IS NOT NULL AND regexp_matches(lower(d.extracted_text), p.pattern))
SELECT present.dataset_id, entity, count(*) AS doc_count, count(*) / any_value(totals.n) AS batch_share
FROM present JOIN totals ON present.dataset_id IS NOT DISTINCT FROM totals.dataset_id
GROUP BY present.dataset_id, entity
"""


def redaction_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, rows carrying redaction markers, and the mean and peak signal.

    Spots batches whose documents withhold unusually much.
    """
    scored = feat.with_redaction_signal(
        read_documents(spark, tables_dir).select("dataset_id", "extracted_text"), tb.redaction_terms(spark, tables_dir)
    )
    return scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count_if(F.col("redaction_signal") > 0).alias("docs_marked"),
        F.avg("redaction_signal").alias("avg_signal"),
        F.max("redaction_signal").alias("max_signal"),
    )


REDACTION_BY_DATASET_SQL = f"""
WITH s AS (SELECT d.dataset_id, {S.signal()} AS sig FROM extracted_docs d)
SELECT dataset_id, count(*) AS doc_count, count(*) FILTER (WHERE sig > 0) AS docs_marked,
       avg(sig) AS avg_signal, CAST(max(sig) AS INTEGER) AS max_signal
FROM s GROUP BY dataset_id
"""


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category spellings grouped by their trimmed, lower-cased form, with row counts.

    Audits hand-kept categories: variants differing only in case or outer
    spaces land in one group, so their counts can be merged or fixed.
    """
    from casebook.functions.text import strip_unicode

    docs = read_documents(spark, tables_dir).select("document_category")
    return docs.groupBy(F.lower(strip_unicode(F.col("document_category"))).alias("normalised_category"), "document_category").agg(
        F.count(F.lit(1)).alias("doc_count")
    )


CATEGORY_VARIANTS_SQL = f"""
SELECT lower(regexp_replace(regexp_replace(document_category, '^{S.WHITESPACE_CLASS}+', ''), '{S.WHITESPACE_CLASS}+$', '')) AS normalised_category,
       document_category, count(*) AS doc_count
FROM extracted_docs GROUP BY ALL
"""
