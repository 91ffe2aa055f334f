"""Dictionary entities: presence per document, frequencies and co-occurrence.

Presence is one projection over the scan (one ``rlike`` per dictionary
entry on the lower-cased text, shared by all of them).  Every count below is
a hash aggregate with map-side partial aggregation, so a hot entity or a hot
role costs one partial row per task, never a skewed shuffle partition.
Co-occurrence counts documents, not mentions, and implies no relationship.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from casebook.functions import rules as R
from casebook.operators import features as feat
from casebook.session import ensure_checkpoint_dir

Patterns = Sequence[tuple[str, str, str]]


def patterns_frame(spark: SparkSession, patterns: Patterns) -> DataFrame:
    """The (already size-checked) dictionary as a small DataFrame."""
    schema = T.StructType(
        [
            T.StructField("entity", T.StringType(), False),
            T.StructField("pattern", T.StringType(), False),
            T.StructField("kind", T.StringType(), True),
        ]
    )
    return spark.createDataFrame(list(patterns), schema)


def document_entities(docs: DataFrame, patterns: Patterns) -> DataFrame:
    """One row per document row and entity present in it."""
    lowered = F.lower(F.col("extracted_text"))
    candidates = docs.select("file_name", F.explode(R.entity_candidates(lowered, patterns)).alias("entity"))
    return candidates.where(F.col("entity").isNotNull())


def with_total_marker(present: DataFrame, *keys: str) -> DataFrame:
    """Each document row once with a null entity (the row total) and once per entity present."""
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("entities"))
    return present.select(*keys, F.explode(marked).alias("entity"))


def entity_document_frequency(docs: DataFrame, patterns: Patterns) -> DataFrame:
    """Per dictionary entity: documents mentioning it and their share of all rows."""
    spark = docs.sparkSession
    present = feat.with_entities(docs.select("extracted_text"), patterns)
    counts = with_total_marker(present).groupBy("entity").agg(F.count(F.lit(1)).alias("doc_count"))
    # The dictionary plus one marker row (null entity) that picks up the row total.
    dictionary = patterns_frame(spark, patterns).select("entity", "kind").union(
        spark.createDataFrame([(None, None)], "entity string, kind string")
    )
    joined = dictionary.join(F.broadcast(counts), dictionary["entity"].eqNullSafe(counts["entity"]), "left").select(
        dictionary["entity"], "kind", F.coalesce(counts["doc_count"], F.lit(0)).alias("doc_count")
    )
    # A window over the dictionary-sized result spreads the total to every entity.
    total = F.max(F.when(F.col("entity").isNull(), F.col("doc_count"))).over(Window.partitionBy())
    shared = joined.withColumn("_total", total).where(F.col("entity").isNotNull())
    return shared.select(
        "entity",
        "kind",
        F.col("doc_count").cast("long").alias("doc_count"),
        F.when(F.col("_total") > 0, F.col("doc_count") / F.col("_total")).alias("doc_share"),
    )


def chosen_pair_counts(flagged: DataFrame, patterns: Patterns, pairs: Sequence[tuple[str, str]], prefix: str = "has_") -> DataFrame:
    """Documents holding both entities, for each chosen pair, from rows carrying presence flags.

    One global aggregate of one conditional count per pair (a single partial
    row per task); a pair naming an entity missing from the dictionary counts 0.
    """
    if not pairs:
        return flagged.sparkSession.createDataFrame([], "entity_a string, entity_b string, doc_count bigint")
    known = {entity for entity, _, _ in patterns}
    counts = [
        (
            F.count_if(F.col(f"`{prefix}{a}`") & F.col(f"`{prefix}{b}`"))
            if a in known and b in known
            else F.lit(0).cast("long")
        ).alias(f"p{i}")
        for i, (a, b) in enumerate(pairs)
    ]
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("entity_a"), F.lit(b).alias("entity_b"), F.col(f"p{i}").alias("doc_count"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return flagged.agg(*counts).select(F.inline(rows))


def entity_cooccurrence(docs: DataFrame, patterns: Patterns, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Documents holding both entities, for each chosen pair (in the pairs' order)."""
    flagged = feat.with_entity_flags(docs.select("extracted_text"), patterns, prefix="has_")
    return chosen_pair_counts(flagged, patterns, pairs)


def pair_counts(docs: DataFrame, patterns: Patterns, with_total: bool = False, keys: Sequence[str] = ()) -> DataFrame:
    """Documents per unordered pair of distinct present entities (``entity_a`` sorts first).

    Documents are first counted per distinct entity set (a map-side partial
    aggregate, so a common set such as "no entity" costs one row per task),
    and pairs are expanded once per distinct set, weighted by its document
    count.  The expansion therefore grows with the number of distinct sets,
    never with the number of documents, and one document naming many
    entities cannot flood a task with pairs.

    ``keys`` are further grouping columns of ``docs`` (for example the role),
    kept in front of the pair.  With ``with_total`` a ``total`` column
    carries the number of document rows (per key).
    """
    present = feat.with_entities(docs.select(*keys, "extracted_text"), patterns)
    sets = present.groupBy(*keys, F.sort_array("entities").alias("entities")).agg(F.count(F.lit(1)).alias("_docs"))
    pairs = F.expr(
        "flatten(transform(entities, (a, i) -> "
        "transform(slice(entities, i + 2, size(entities)), "
        "b -> named_struct('entity_a', a, 'entity_b', b))))"
    )
    if with_total:
        # Every set also emits one marker pair of nulls, summed into the row total.
        marker = F.array(F.struct(F.lit(None).cast("string").alias("entity_a"), F.lit(None).cast("string").alias("entity_b")))
        exploded = sets.select(*keys, F.explode(F.concat(marker, pairs)).alias("p"), "_docs")
    else:
        exploded = sets.select(*keys, F.explode(pairs).alias("p"), "_docs")
    counts = exploded.groupBy(*keys, F.col("p.entity_a").alias("entity_a"), F.col("p.entity_b").alias("entity_b")).agg(
        F.sum("_docs").alias("doc_count")
    )
    if not with_total:
        return counts
    # At most one row per dictionary pair (per key), so a window per key spreads the total.
    total = F.max(F.when(F.col("entity_a").isNull(), F.col("doc_count"))).over(Window.partitionBy(*keys))
    return counts.withColumn("total", total).where(F.col("entity_a").isNotNull())


def entity_pairs_by_role(docs: DataFrame, role_rules: Sequence[tuple[int, str, str]], patterns: Patterns) -> DataFrame:
    """Per role and unordered entity pair: rows of the role holding both, and their share of the role's rows."""
    with_role = feat.with_role(docs.select("document_category", "extracted_text"), role_rules)
    counts = pair_counts(with_role, patterns, with_total=True, keys=["doc_role"])
    return counts.select(
        "doc_role", "entity_a", "entity_b", "doc_count", (F.col("doc_count") / F.col("total")).alias("role_share")
    )


def entity_prevalence_by_role(
    docs: DataFrame, role_rules: Sequence[tuple[int, str, str]], patterns: Patterns
) -> DataFrame:
    """Per (role, entity present at least once): rows and share of the role's rows."""
    present = feat.with_entities(feat.with_role(docs.select("document_category", "extracted_text"), role_rules), patterns)
    counts = with_total_marker(present, "doc_role").groupBy("doc_role", "entity").agg(
        F.count(F.lit(1)).alias("doc_count")
    )
    by_role = Window.partitionBy("doc_role")
    role_total = F.max(F.when(F.col("entity").isNull(), F.col("doc_count"))).over(by_role)
    shared = counts.withColumn("_role_total", role_total)
    return shared.where(F.col("entity").isNotNull()).select(
        "doc_role", "entity", "doc_count", (F.col("doc_count") / F.col("_role_total")).alias("role_share")
    )



def entity_role_lift(docs: DataFrame, role_rules: Sequence[tuple[int, str, str]], patterns: Patterns) -> DataFrame:
    """Per (role, entity present at least once): how characteristic the entity is of the role.

    ``doc_count`` rows of the role hold the entity; ``role_share`` is their
    share of the role's rows, ``corpus_share`` the share of all rows holding
    the entity, and ``lift = role_share / corpus_share`` (above 1: the entity
    is over-represented in the role).  The text is read once, into the same
    per-(role, entity) aggregate as the prevalence report; that small result
    is checkpointed, the corpus row count is read from it as one number, and
    the role and entity totals are windows partitioned by role and by entity.
    """
    present = feat.with_entities(feat.with_role(docs.select("document_category", "extracted_text"), role_rules), patterns)
    counts = with_total_marker(present, "doc_role").groupBy("doc_role", "entity").agg(
        F.count(F.lit(1)).alias("doc_count")
    )
    ensure_checkpoint_dir(docs.sparkSession)
    counts = counts.checkpoint(eager=True)
    all_rows = counts.where(F.col("entity").isNull()).agg(F.sum("doc_count")).first()[0] or 0
    role_total = F.max(F.when(F.col("entity").isNull(), F.col("doc_count"))).over(Window.partitionBy("doc_role"))
    entity_total = F.sum("doc_count").over(Window.partitionBy("entity"))
    shared = counts.withColumns({"_role_total": role_total, "_entity_total": entity_total}).where(F.col("entity").isNotNull())
    role_share = F.col("doc_count") / F.col("_role_total")
    corpus_share = F.col("_entity_total") / F.lit(all_rows)
    return shared.select(
        "doc_role",
        "entity",
        "doc_count",
        role_share.alias("role_share"),
        corpus_share.alias("corpus_share"),
        (role_share / corpus_share).alias("lift"),
    )


def entity_redaction_profile(docs: DataFrame, terms: Sequence[tuple[str, str]], patterns: Patterns) -> DataFrame:
    """Per dictionary entity: how heavily the rows mentioning it are redaction-marked.

    ``doc_count`` rows mention the entity, ``docs_with_markers`` of them carry
    at least one marker, ``avg_signal`` and ``max_signal`` describe their
    redaction signal, ``corpus_avg_signal`` is the mean over every row and
    ``signal_ratio`` the entity's mean against it (null when either is
    missing or the corpus mean is 0).  Entities no row mentions appear with
    0 rows.  One pass over the text; each row contributes once to the corpus
    marker and once per entity present, into a map-side partial aggregate.
    """
    spark = docs.sparkSession
    lowered = feat.with_lower_text(docs.select("extracted_text"))
    scored = feat.with_redaction_signal(feat.with_entities(lowered, patterns), terms)
    marked = F.concat(F.array(F.lit(None).cast("string")), F.col("entities"))
    stats = (
        scored.select(F.explode(marked).alias("entity"), "redaction_signal")
        .groupBy("entity")
        .agg(
            F.count(F.lit(1)).alias("doc_count"),
            F.count_if(F.col("redaction_signal") > 0).alias("docs_with_markers"),
            F.avg("redaction_signal").alias("avg_signal"),
            F.max("redaction_signal").alias("max_signal"),
        )
    )
    # The dictionary plus one marker row (null entity) that picks up the corpus figures.
    dictionary = patterns_frame(spark, patterns).select("entity", "kind").union(
        spark.createDataFrame([(None, None)], "entity string, kind string")
    )
    joined = dictionary.join(F.broadcast(stats), dictionary["entity"].eqNullSafe(stats["entity"]), "left").select(
        dictionary["entity"],
        "kind",
        F.coalesce(stats["doc_count"], F.lit(0)).alias("doc_count"),
        F.coalesce(stats["docs_with_markers"], F.lit(0)).alias("docs_with_markers"),
        stats["avg_signal"],
        stats["max_signal"],
    )
    # The result is dictionary-sized, so one window spreads the corpus mean.
    corpus = F.max(F.when(F.col("entity").isNull(), F.col("avg_signal"))).over(Window.partitionBy())
    spread = joined.withColumn("corpus_avg_signal", corpus).where(F.col("entity").isNotNull())
    return spread.select(
        "entity",
        "kind",
        F.col("doc_count").cast("long").alias("doc_count"),
        F.col("docs_with_markers").cast("long").alias("docs_with_markers"),
        "avg_signal",
        F.col("max_signal").cast("int").alias("max_signal"),
        "corpus_avg_signal",
        F.when(F.col("corpus_avg_signal") > 0, F.col("avg_signal") / F.col("corpus_avg_signal")).alias("signal_ratio"),
    )
