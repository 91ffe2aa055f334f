"""Finds licences by the digest of their canonical text, with DataFrame functions alone.

The known texts lie in ``licences.json``; a table of other texts can be given instead.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as the same, once punctuation is gone.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement", "whilst": "while", "favour": "favor", "organisation": "organization", "https": "http"}
# Lines that name the owner: the word or sign comes first, then a year, a gap to fill in or a name.  A list item (c) is none,
# nor is a line of the licence itself that happens to break before the word.
_OWNER = (
    r"(?m)^[^\p{L}\n]*(?:(?i:copyright)[ \t:]*(?:\([cC]\)|©)|©"
    r"|(?:(?i:copyright)[ \t:]+|\([cC]\)[ \t]*)(?:(?i:by|copyright)[ \t]+)?[\d<\[{]"
    r"|(?i:copyright)[ \t]+(?!(?i:notices?|holders?|owners?|statements?|licen[cs]es?|laws?|interests?|and|or|in|on|to|for)\b)\p{Lu})[^\n]*$"
    r"|(?i:\ball rights reserved\b)"
)
# Words one of which stands in every licence; other texts are not digested.
_HINT = r"(?i)licen[cs]|permission|redistribution"


def canonical(text: Column, owner: bool = False) -> Column:
    """Lower case, without punctuation, in one spelling, with single spaces; without copyright lines unless ``owner`` is set."""
    text = text if owner else F.regexp_replace(text, _OWNER, " ")
    text = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for other, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{other}\b", usual)
    return F.trim(text)


def digests(text: Column) -> Column:
    """Digests of the canonical text without and with its copyright lines.

    The second finds licences whose own copyright line was run together with the next one.
    """
    return F.array_distinct(F.array(*(F.sha2(canonical(text, owner).cast("binary"), 256) for owner in (False, True))))


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the texts that come with the library."""
    rows = json.loads(files("casebook.llm").joinpath("licences.json").read_text("utf-8"))
    return spark.createDataFrame([(r["licence"], r["text"]) for r in rows], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, licence, whole, places``: the known licences that a document is, or holds as a paragraph or line of its own.

    ``whole`` tells that the document is nothing but the licence; ``places``
    counts the lines and paragraphs that are.  Null and empty texts hold none.  Copies of a row are
    counted as one document if they share an id.  Known texts without a word on licences or permission find nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(_HINT))
    # A paragraph of one line is that line.
    lines = F.split("text", r"\n")
    paragraphs = F.filter(F.split("text", r"\n\s*\n"), lambda p: F.contains(F.trim(p), F.lit("\n")))
    parts = F.filter(F.concat(F.array("text"), lines, paragraphs), lambda p: p.rlike(_HINT))
    found = texts.select("id", F.monotonically_increasing_id().alias("row"), F.posexplode(parts)).select(
        "id", F.struct("row", "pos").alias("place"), F.explode(digests(F.col("col"))).alias("digest")
    )
    known = known.where(F.col("text").rlike(_HINT)).select("licence", F.explode(digests(F.col("text"))).alias("digest")).distinct()
    # Both digests of a part may name the same licence.
    whole = F.col("place.pos") == 0
    return found.join(known, "digest").groupBy(F.col("id").alias(id_col), "licence").agg(
        F.max(whole).alias("whole"), F.count_distinct(F.when(~whole, F.col("place"))).alias("places")
    )
