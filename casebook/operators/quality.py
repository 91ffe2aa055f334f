"""Data-quality checks around ingest: manifest, raw file folder and stored document table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.functions.text import (
    FILE_NOT_FOUND,
    OCR_NEEDED,
    SENTINELS,
    UNICODE_WHITESPACE,
    flag_is_one,
    preview,
    text_length_int,
)

MANIFEST_KEY = ["dataset_id", "file_id", "document_category"]


def file_names_in_folder(files: DataFrame, folder: str) -> DataFrame:
    """Raw files lying directly in ``folder``: adds ``file_name`` (the last path segment).

    The prefix test is pushed into the scan as a string-prefix filter.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    direct = F.col("path").startswith(prefix) & ~rest.contains("/") & (rest != F.lit(""))
    return files.where(direct).withColumn("file_name", rest)


def last_segment(path: F.Column) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def manifest_with_counts(manifest: DataFrame) -> DataFrame:
    """Distinct manifest rows (nulls equal) with ``occurrences``."""
    return manifest.groupBy(*MANIFEST_KEY).agg(F.count(F.lit(1)).alias("occurrences"))


def present_file_names(files: DataFrame, folder: str) -> DataFrame:
    """Names of non-empty files directly in ``folder`` (one row per name)."""
    return file_names_in_folder(files.select("path", "length"), folder).where(F.col("length") > 0).select("file_name").distinct()


def missing_files(manifest: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Distinct manifest rows whose file is absent or empty, with how often each is listed."""
    rows = manifest_with_counts(manifest).withColumn("file_name", F.concat(F.col("file_id"), F.lit(".pdf")))
    missing = rows.join(present_file_names(files, folder), "file_name", "left_anti")
    return missing.select(*MANIFEST_KEY, F.col("occurrences").alias("listed"))


def unlisted_files(manifest: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Raw files no manifest row names, with why ingest ignores them."""
    prefix = folder if folder.endswith("/") else folder + "/"
    listing = files.select("path", "length", "modification_time").withColumn("file_name", last_segment(F.col("path")))
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    inside = F.col("path").startswith(prefix) & ~rest.contains("/")
    names = manifest.select(F.concat(F.col("file_id"), F.lit(".pdf")).alias("_listed")).where(F.col("_listed").isNotNull()).distinct()
    marked = listing.withColumn("_inside", inside)
    joined = marked.join(names, (F.col("file_name") == F.col("_listed")) & F.col("_inside"), "left_anti")
    reason = (
        F.when(~F.col("file_name").endswith(".pdf"), F.lit("not_pdf"))
        .when(~F.col("_inside"), F.lit("outside"))
        .otherwise(F.lit("unlisted"))
    )
    return joined.select("path", "file_name", "length", "modification_time", reason.alias("reason"))


def manifest_problems(manifest: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """One row per distinct manifest row and problem found, with the row's occurrences.

    Problems: repeated, id_not_trimmed, no_category, file_missing, id_conflict.
    """
    rows = manifest_with_counts(manifest).withColumn("file_name", F.concat(F.col("file_id"), F.lit(".pdf")))
    present = present_file_names(files, folder).withColumn("_found", F.lit(True))
    # Rows sharing a file_id but differing elsewhere: more than one distinct row per file_id.
    variants = F.count(F.lit(1)).over(Window.partitionBy("file_id"))
    checked = rows.join(present, "file_name", "left").withColumn("_variants", variants)
    problems = F.array(
        F.when(F.col("occurrences") > 1, F.lit("repeated")),
        F.when(F.col("file_id") != F.btrim(F.col("file_id"), F.lit(UNICODE_WHITESPACE)), F.lit("id_not_trimmed")),
        F.when(
            F.col("document_category").isNull() | (F.btrim(F.col("document_category"), F.lit(UNICODE_WHITESPACE)) == F.lit("")),
            F.lit("no_category"),
        ),
        F.when(F.col("_found").isNull(), F.lit("file_missing")),
        F.when(F.col("_variants") > 1, F.lit("id_conflict")),
    )
    return checked.select(*MANIFEST_KEY, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"), "occurrences")


def ocr_queue(docs: DataFrame) -> DataFrame:
    """Distinct documents that need OCR, with the reason."""
    flagged = docs.where(flag_is_one(docs, "ocr_needed")).select(
        "file_name", "dataset_id", "document_category", "extracted_text", text_length_int(docs).alias("text_length_int")
    )
    reason = (
        F.when(F.col("extracted_text") == F.lit(FILE_NOT_FOUND), F.lit("missing"))
        .when(F.col("text_length_int") > 0, F.lit("too_short"))
        .otherwise(F.lit("unreadable"))
    )
    return flagged.select("file_name", "dataset_id", "document_category", reason.alias("reason"), "text_length_int").distinct()


def outcomes_by_dataset(docs: DataFrame) -> DataFrame:
    """Per batch: rows, succeeded, missing, unreadable and too short."""
    view = docs.select(
        "dataset_id",
        flag_is_one(docs, "extraction_success").alias("ok"),
        "extracted_text",
        text_length_int(docs).alias("len"),
    )
    ocr = F.col("extracted_text") == F.lit(OCR_NEEDED)
    return view.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("ok")).alias("succeeded"),
        F.count_if(F.col("extracted_text") == F.lit(FILE_NOT_FOUND)).alias("missing"),
        F.count_if(ocr & (F.col("len").isNull() | (F.col("len") == 0))).alias("unreadable"),
        F.count_if(ocr & (F.col("len") > 0)).alias("too_short"),
    )


def document_problems(docs: DataFrame) -> DataFrame:
    """Each row with the array of extraction rules it breaks (``problems``)."""
    text = F.col("extracted_text")
    sentinel = text.isin(*SENTINELS)
    ocr = F.col("ocr_needed").cast("string")
    ok = F.col("extraction_success").cast("string")
    flags_ok = (
        F.when(sentinel, ocr == F.lit("1")).otherwise(ocr == F.lit("0"))
        & (((ocr == F.lit("1")) & (ok == F.lit("0"))) | ((ocr == F.lit("0")) & (ok == F.lit("1"))))
    )
    length = text_length_int(docs)
    checks = F.array(
        F.when(~F.coalesce(F.col("file_name") == F.concat(F.col("file_id"), F.lit(".pdf")), F.lit(False)), F.lit("file_name_mismatch")),
        F.when(~F.coalesce(flags_ok, F.lit(False)), F.lit("flags_inconsistent")),
        F.when(length.isNull(), F.lit("length_unreadable")),
        F.when(
            F.coalesce((ok == F.lit("1")) & (length != F.char_length(text)), F.lit(False)),
            F.lit("length_mismatch"),
        ),
        F.when(~F.coalesce(F.col("text_preview") == preview(text), F.lit(False)), F.lit("preview_mismatch")),
    )
    return docs.withColumn("problems", F.filter(checks, lambda p: p.isNotNull()))


def document_problem_counts(flagged: DataFrame) -> DataFrame:
    """Per (file name, problem): offending rows, repeats included."""
    return (
        flagged.select("file_name", F.explode("problems").alias("problem"))
        .groupBy("file_name", "problem")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
