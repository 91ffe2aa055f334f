"""Content analytics over annotated documents: roles and redaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.operators import features as feat
from casebook.operators.profiling import DEFAULT_TOP_K


def role_summary(annotated: DataFrame) -> DataFrame:
    """Per role: rows, unrounded mean length and mean redaction signal.

    ``annotated`` carries ``doc_role``, ``text_length_int`` and
    ``redaction_signal`` (see :func:`features.annotate`).
    """
    return annotated.groupBy("doc_role").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.avg("text_length_int").alias("avg_length"),
        F.avg("redaction_signal").alias("avg_redaction_signal"),
    )


def redaction_ranking(annotated: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` rows with the highest signal; ties by file name, then category."""
    view = annotated.select("file_name", "document_category", "doc_role", "text_length_int", "redaction_signal")
    return view.orderBy(
        F.col("redaction_signal").desc_nulls_last(),
        F.col("file_name").asc_nulls_first(),
        F.col("document_category").asc_nulls_first(),
    ).limit(k)


def case_content(annotated: DataFrame) -> DataFrame:
    """The per-document annotation as delivered: role, length and redaction counts."""
    return annotated.select(
        "file_name",
        "document_category",
        "doc_role",
        "text_length_int",
        "black_box_count",
        "redaction_word_hits",
        "redaction_signal",
    )


def role_category_matrix(docs: DataFrame, role_rules: Sequence[tuple[int, str, str]]) -> DataFrame:
    """Rows per (assigned role, stored category), to audit the role rules."""
    return (
        feat.with_role(docs.select("document_category"), role_rules)
        .groupBy("doc_role", "document_category")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def redaction_by_category(docs: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Per stored category: rows, rows with any marker, total, mean and max signal."""
    scored = feat.with_redaction_signal(docs.select("document_category", "extracted_text"), terms)
    return scored.groupBy("document_category").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count_if(F.col("redaction_signal") > 0).alias("docs_marked"),
        F.sum(F.col("redaction_signal").cast("long")).alias("total_signal"),
        F.avg("redaction_signal").alias("avg_signal"),
        F.max("redaction_signal").alias("max_signal"),
    )


def file_signals(docs: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Greatest redaction signal per exact file name (one row per file)."""
    scored = feat.with_redaction_signal(docs.select("file_name", "extracted_text"), terms)
    return scored.groupBy("file_name").agg(F.max("redaction_signal").alias("computed_signal"))


def role_redaction_contrast(docs: DataFrame, role_rules, terms) -> DataFrame:
    """Per role: the redaction signal of its rows against all other rows, with Welch's t statistic.

    One pass over the text: every row adds to its role and to a corpus marker
    (null role), each group keeping its count, mean and population variance
    (Spark's mergeable, numerically stable moments).  A role's "rest" is the
    corpus with that role's group removed, using the exact inverse of the
    formula that combines two groups' moments, so no row is read twice and
    no table is joined to itself.  Standard deviations are sample ones;
    ``welch_t`` is null when either side has fewer than two rows or no spread.
    """
    scored = feat.with_redaction_signal(feat.with_role(docs.select("document_category", "extracted_text"), role_rules), terms)
    marked = F.array(F.col("doc_role"), F.lit(None).cast("string"))
    moments = (
        scored.select(F.explode(marked).alias("doc_role"), F.col("redaction_signal").cast("double").alias("sig"))
        .groupBy("doc_role")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("sig").alias("mean"), F.var_pop("sig").alias("var_pop"))
        .withColumn("m2", F.col("var_pop") * F.col("n"))
    )
    # Roles come from the size-checked rules, so one window over this small result spreads the corpus figures.
    corpus = Window.partitionBy()
    with_corpus = moments.withColumns(
        {
        }
    ).where(F.col("doc_role").isNotNull())
    # The rest is put together from the other roles' moments; taking a role's from the corpus's would leave rounding as spread.
    everyone = F.collect_list(F.struct("doc_role", "n", "mean", "m2")).over(corpus)
    with_corpus = with_corpus.withColumn("_everyone", everyone)
    others = F.filter("_everyone", lambda r: r["doc_role"] != F.col("doc_role"))
    with_corpus = with_corpus.withColumn("_others", others)
    total = lambda f: F.aggregate("_others", F.lit(0.0), lambda done, r: done + f(r))
    rest_n = total(lambda r: r["n"])
    means = F.transform("_others", lambda r: r["mean"])
    rest_mean = F.when(F.array_min(means) == F.array_max(means), F.array_max(means)).when(
        rest_n > 0, total(lambda r: r["n"] * r["mean"]) / rest_n
    )
    rest = with_corpus.withColumns({"rest_n": rest_n, "rest_mean": rest_mean})
    rest_m2 = total(lambda r: r["m2"] + r["n"] * F.pow(r["mean"] - F.col("rest_mean"), 2))
    var = F.when(F.col("n") > 1, F.col("m2") / (F.col("n") - 1))
    rest_var = F.when(F.col("rest_n") > 1, rest_m2 / (F.col("rest_n") - 1))
    stats = rest.withColumns({"_var": var, "_rest_var": rest_var})
    spread = F.col("_var") / F.col("n") + F.col("_rest_var") / F.col("rest_n")
    return stats.select(
        "doc_role",
        F.col("n").alias("doc_count"),
        F.col("mean").alias("avg_signal"),
        F.sqrt("_var").alias("stddev_signal"),
        F.col("rest_n").cast("long").alias("rest_count"),
        F.col("rest_mean").alias("rest_avg_signal"),
        F.sqrt("_rest_var").alias("rest_stddev_signal"),
        F.when(spread > 0, (F.col("mean") - F.col("rest_mean")) / F.sqrt(spread)).alias("welch_t"),
    )
