"""Load-profile reports over the document table.

Every report is a partial + final hash aggregate (or a per-partition top-k
merged once), so none of them moves document text through a shuffle: the
projections below keep only the short columns each report needs, and
Catalyst prunes the text column from the scan when it is not used.
Grouped reports come back unsorted; callers sort the few result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from casebook.functions.text import flag_is_one, text_length_int
from casebook.session import ensure_checkpoint_dir

DEFAULT_TOP_K = 20


def rounded_mean_2(sum_col: str, n_col: str) -> F.Column:
    """Exact mean ``sum/n`` rounded to 2 decimals, halves away from zero.

    Computed with exact integer arithmetic on the sum and count, so it never
    suffers the binary rounding of a double mean (41/40 gives 1.03).
    """
    return F.expr(
        f"CASE WHEN {n_col} = 0 OR {n_col} IS NULL THEN NULL ELSE "
        f"CAST((CASE WHEN {sum_col} < 0 THEN -1 ELSE 1 END) * "
        f"((abs(CAST({sum_col} AS DECIMAL(38,0))) * 200 + {n_col}) div (2 * {n_col})) AS DOUBLE) / 100 END"
    )


def document_count(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("doc_count"))


def value_counts(docs: DataFrame, column: str) -> DataFrame:
    """Rows per stored value of ``column``; null is a value of its own."""
    return docs.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def length_stats(docs: DataFrame) -> DataFrame:
    """Corpus min, max and exactly rounded mean of the integer length."""
    lens = docs.select(text_length_int(docs).alias("len"))
    agg = lens.agg(
        F.min("len").alias("min_text_length"),
        F.max("len").alias("max_text_length"),
        F.sum(F.col("len").cast("long")).alias("_sum"),
        F.count("len").alias("_n"),
    )
    return agg.select(
        "min_text_length",
        "max_text_length",
        rounded_mean_2("_sum", "_n").alias("avg_text_length"),
    )


def category_length_stats(docs: DataFrame) -> DataFrame:
    """Per stored category: rows, min, max and exactly rounded mean length."""
    lens = docs.select("document_category", text_length_int(docs).alias("len"))
    agg = lens.groupBy("document_category").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
        F.sum(F.col("len").cast("long")).alias("_sum"),
        F.count("len").alias("_n"),
    )
    return agg.select(
        "document_category", "doc_count", "min_len", "max_len", rounded_mean_2("_sum", "_n").alias("avg_len")
    )


def category_analysis(docs: DataFrame) -> DataFrame:
    """Per stored category: rows and the unrounded mean length."""
    lens = docs.select("document_category", text_length_int(docs).alias("len"))
    return lens.groupBy("document_category").agg(
        F.count(F.lit(1)).alias("doc_count"), F.avg("len").alias("avg_length")
    )


def profile_summary(docs: DataFrame) -> DataFrame:
    """One row of headline load figures: rows, categories, outcomes and lengths."""
    cols = docs.select(
        "document_category",
        flag_is_one(docs, "ocr_needed").alias("ocr"),
        flag_is_one(docs, "extraction_success").alias("ok"),
        text_length_int(docs).alias("len"),
    )
    agg = cols.agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count_distinct("document_category").alias("category_count"),
        F.count_if(F.col("ocr")).alias("ocr_needed_count"),
        F.count_if(F.col("ok")).alias("success_count"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
        F.sum(F.col("len").cast("long")).alias("_sum"),
        F.count("len").alias("_n"),
    )
    return agg.select(
        "doc_count",
        "category_count",
        "ocr_needed_count",
        "success_count",
        "min_len",
        "max_len",
        rounded_mean_2("_sum", "_n").alias("avg_len"),
    )


def longest_documents(docs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` longest rows; ties by file name, then category (nulls first)."""
    view = docs.select("file_name", "document_category", text_length_int(docs).alias("text_length_int"))
    return view.orderBy(
        F.col("text_length_int").desc_nulls_last(),
        F.col("file_name").asc_nulls_first(),
        F.col("document_category").asc_nulls_first(),
    ).limit(k)


def shortest_documents(docs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` shortest rows; unreadable lengths (null) first."""
    view = docs.select("file_name", "document_category", text_length_int(docs).alias("text_length_int"))
    return view.orderBy(
        F.col("text_length_int").asc_nulls_first(),
        F.col("file_name").asc_nulls_first(),
        F.col("document_category").asc_nulls_first(),
    ).limit(k)


def sample_rows(docs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """First ``k`` rows by file name with extraction fields and integer length."""
    view = docs.select(
        "file_name",
        "document_category",
        F.col("extraction_method").cast("string").alias("extraction_method"),
        F.col("ocr_needed").cast("string").alias("ocr_needed"),
        F.col("extraction_success").cast("string").alias("extraction_success"),
        text_length_int(docs).alias("text_length_int"),
    )
    return view.orderBy(*[F.col(c).asc_nulls_first() for c in view.columns]).limit(k)


def etl_preview(docs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """First ``k`` converted rows by file name, stored values as text."""
    view = docs.select(
        "file_name",
        "document_category",
        F.col("extraction_method").cast("string").alias("extraction_method"),
        F.col("ocr_needed").cast("string").alias("ocr_needed"),
        F.col("text_length_chars").cast("string").alias("text_length_chars"),
    )
    return view.orderBy(*[F.col(c).asc_nulls_first() for c in view.columns]).limit(k)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of ``df`` with 1-based position, SQL type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def length_histogram(docs: DataFrame) -> DataFrame:
    """Rows per fixed length band; all six bands appear, empty ones with 0."""
    lens = docs.select(text_length_int(docs).alias("len"))
    bands = [
        ("0-199", (F.col("len") >= 0) & (F.col("len") <= 199)),
        ("200-999", (F.col("len") >= 200) & (F.col("len") <= 999)),
        ("1000-9999", (F.col("len") >= 1000) & (F.col("len") <= 9999)),
        ("10000-99999", (F.col("len") >= 10000) & (F.col("len") <= 99999)),
        ("100000+", F.col("len") >= 100000),
        ("unknown", F.col("len").isNull() | (F.col("len") < 0)),
    ]
    # One global aggregate (a single partial row per task), then six rows.
    agg = lens.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"b{i}") for i, (_, cond) in enumerate(bands)])
    stacked = ", ".join(f"'{label}', b{i}" for i, (label, _) in enumerate(bands))
    return agg.selectExpr(f"stack({len(bands)}, {stacked}) AS (bucket, doc_count)")


def running_totals(items: DataFrame, order: list[F.Column], values: list[str]) -> DataFrame:
    """Adds ``cum_<v>`` per value column: the inclusive running sum of ``v`` in ``order``.

    No task sees more than one range partition: rows are range-sorted and
    checkpointed (so the partitioning is fixed), each partition's running
    sums come from a window over that partition alone, and the sums of all
    earlier partitions (one short row per partition, broadcast) are added.
    """
    ensure_checkpoint_dir(items.sparkSession)
    placed = (
        items.orderBy(*order)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumns({f"_local_{v}": F.sum(v).over(within) for v in values})
    parts = placed.groupBy("_pid").agg(*[F.sum(v).alias(f"_part_{v}") for v in values])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "_pid", *[F.coalesce(F.sum(f"_part_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        *items.columns, *[(F.col(f"_off_{v}") + F.col(f"_local_{v}")).alias(f"cum_{v}") for v in values]
    )


DEFAULT_TOP_PERCENTS = (1, 5, 10, 20, 50, 100)


def length_concentration(docs: DataFrame, percents: tuple[int, ...] = DEFAULT_TOP_PERCENTS) -> DataFrame:
    """How much of the corpus text the longest documents hold.

    For each ``p`` in ``percents``: the top ``ceil(p% of n)`` documents by
    length (n = rows with a readable, non-negative length), the characters
    they hold, their share of all characters (null when there are none) and
    the shortest length among them.  Rows with the same length and file name
    are first counted together (a partial aggregate), so the ranking runs
    over distinct rows weighted by their copies and a row repeated a huge
    number of times is one row there; a band ending inside such a group
    takes only the copies it needs.
    """
    spark = docs.sparkSession
    lengths = docs.select("file_name", text_length_int(docs).alias("len")).where(F.col("len") >= 0)
    groups = lengths.groupBy("len", "file_name").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "chars", F.col("len").cast("long") * F.col("copies")
    )
    n, total = groups.agg(F.sum("copies"), F.sum("chars")).first()
    n, total = n or 0, total or 0
    bands = spark.createDataFrame(
        [(int(p), (int(p) * n + 99) // 100) for p in percents], "top_percent int, documents bigint"
    )
    ranked = running_totals(groups, [F.col("len").desc(), F.col("file_name").asc_nulls_first()], ["copies", "chars"])
    first_rank = F.col("cum_copies") - F.col("copies")
    # The group holding each band's last document; bands are a handful of rows.
    ends = ranked.join(F.broadcast(bands), (first_rank < F.col("documents")) & (F.col("documents") <= F.col("cum_copies")))
    held = ends.select(
        "top_percent",
        (F.col("cum_chars") - F.col("chars") + (F.col("documents") - first_rank) * F.col("len")).alias("characters"),
        F.col("len").alias("shortest_length"),
    )
    # Band ranges are disjoint, so ``held`` has at most one row per band.
    result = bands.join(F.broadcast(held), "top_percent", "left")
    characters = F.coalesce(F.col("characters"), F.lit(0)).cast("long")
    return result.select(
        "top_percent",
        "documents",
        characters.alias("characters"),
        (F.when(F.lit(total) > 0, characters / F.lit(total))).alias("character_share"),
        F.col("shortest_length").cast("int").alias("shortest_length"),
    )
