"""What a fresh document table would change in a stored one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.rules import redaction_signal
from casebook.functions.text import flag_is_one


def _side(docs: DataFrame, terms: Sequence[tuple[str, str]], fresh: bool) -> DataFrame:
    text = F.when(flag_is_one(docs, "extraction_success"), F.col("extracted_text"))
    return docs.select(
        "file_name",
        F.sha2(text.cast("binary"), 256).alias("digest"),
        F.length(text).alias("length"),
        F.when(text.isNotNull(), redaction_signal(text, F.lower(text), terms)).alias("signal"),
        F.lit(fresh).alias("fresh"),
    )


def changed_documents(fresh: DataFrame, stored: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """``file_name, change``, and the greatest length and redaction signal of its texts on each side.

    Texts are compared by digest, so none of them crosses the network.  Each is counted once
    for a file however often its row repeats, and the two tables meet in one grouping, not in a join.
    """
    sides = _side(fresh, terms, True).unionByName(_side(stored, terms, False))
    texts = sides.groupBy("file_name", "digest", "length", "signal").agg(F.bool_or("fresh").alias("new"), F.bool_or(~F.col("fresh")).alias("old"))
    readable = F.col("digest").isNotNull()
    greatest = lambda side, value: F.max(F.when(F.col(side), F.col(value))).alias(f"{side}_{value}")
    files = texts.groupBy("file_name").agg(
        F.bool_or("new").alias("in_new"),
        F.bool_or("old").alias("in_old"),
        F.bool_or(F.col("new") & readable).alias("new_text"),
        F.bool_or(F.col("old") & readable).alias("old_text"),
        F.bool_or(F.col("new") & F.col("old") & readable).alias("same"),
        *[greatest(side, value) for value in ("length", "signal") for side in ("old", "new")],
    )
    change = (
        F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "kept")
        .when(F.col("new_text") & ~F.col("old_text"), "recovered").when(F.col("old_text") & ~F.col("new_text"), "lost")
        .when(~F.col("new_text"), "unreadable").when(F.col("same"), "same").otherwise("changed")
    )
    return files.select("file_name", change.alias("change"), "old_length", "new_length", "old_signal", "new_signal")
