"""Documents by page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.rules import present_entities, redaction_signal
from casebook.functions.text import flag_is_one

PAGE_END = "\f"


def page_index(docs: DataFrame, terms: Sequence[tuple[str, str]], patterns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``file_name, page, page_length, redaction_signal, entities`` for every page of every different text of a file.

    Pages are counted from 1; blank ones are kept.  Texts are told apart by digest, so only a page's short row crosses the network.
    """
    text = F.col("extracted_text")
    done = docs.where(flag_is_one(docs, "extraction_success"))
    pages = done.select("file_name", F.sha2(text.cast("binary"), 256).alias("digest"), F.posexplode(F.split(text, PAGE_END, -1)).alias("at", "text"))
    rows = pages.select(
        "file_name",
        "digest",
        (F.col("at") + 1).alias("page"),
        F.length("text").alias("page_length"),
        redaction_signal(F.col("text"), F.lower("text"), terms).alias("redaction_signal"),
        present_entities(F.lower("text"), patterns).alias("entities"),
    )
    return rows.distinct().drop("digest")
