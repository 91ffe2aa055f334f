"""Per-document annotations: integer length, role, redaction counts, entity flags.

Each step is one ``withColumns`` projection, so Catalyst collapses the chain
into a single stage over the scan and prunes every column no report reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions import rules as R
from casebook.functions.text import text_length_int


def with_length(docs: DataFrame) -> DataFrame:
    """Adds ``text_length_int``: the stored length read as an integer."""
    return docs.withColumn("text_length_int", text_length_int(docs))


def with_lower_text(docs: DataFrame) -> DataFrame:
    """Adds ``text_lower``, the lower-cased text that words and entities are matched in."""
    return docs.withColumn("text_lower", F.lower(F.col("extracted_text")))


def with_role(docs: DataFrame, role_rules: Sequence[tuple[int, str, str]]) -> DataFrame:
    """Adds ``doc_role`` from the ordered keyword rules over the category."""
    return docs.withColumn("doc_role", R.role_of(F.col("document_category"), role_rules))


def with_redaction(docs: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Adds ``black_box_count``, ``redaction_word_hits`` and ``redaction_signal``."""
    text = F.col("extracted_text")
    lowered = F.col("text_lower") if "text_lower" in docs.columns else F.lower(text)
    boxes, words = R.redaction_counts(text, lowered, terms)
    return docs.withColumns({"black_box_count": boxes, "redaction_word_hits": words}).withColumn(
        "redaction_signal", (F.col("black_box_count") + F.col("redaction_word_hits")).cast("int")
    )


def with_redaction_signal(docs: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Adds only ``redaction_signal`` (no intermediate columns)."""
    text = F.col("extracted_text")
    lowered = F.col("text_lower") if "text_lower" in docs.columns else F.lower(text)
    return docs.withColumn("redaction_signal", R.redaction_signal(text, lowered, terms))


def with_entity_flags(docs: DataFrame, patterns: Sequence[tuple[str, str, str]], prefix: str = "has_") -> DataFrame:
    """Adds one boolean presence column per dictionary entity."""
    lowered = F.col("text_lower") if "text_lower" in docs.columns else F.lower(F.col("extracted_text"))
    return docs.withColumns(R.entity_flag_columns(lowered, patterns, prefix))


def with_entities(docs: DataFrame, patterns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Adds ``entities``: the array of dictionary entities present in the text."""
    lowered = F.col("text_lower") if "text_lower" in docs.columns else F.lower(F.col("extracted_text"))
    return docs.withColumn("entities", R.present_entities(lowered, patterns))


def annotate(
    docs: DataFrame,
    role_rules: Sequence[tuple[int, str, str]],
    terms: Sequence[tuple[str, str]],
) -> DataFrame:
    """Length, role and redaction columns together: the content-analysis view."""
    return with_redaction(with_role(with_lower_text(with_length(docs)), role_rules), terms)


def with_pair_flags(flagged: DataFrame, pairs: Sequence[tuple[str, str]], prefix: str = "has_") -> DataFrame:
    """Adds one 0/1 column ``<a>_<b>`` per chosen pair: 1 when the row holds both entities.

    ``flagged`` carries the boolean presence columns of :func:`with_entity_flags`.
    Summing these columns counts documents, not mentions, per pair.
    """
    return flagged.withColumns(
        {
            f"{a}_{b}": (F.col(f"`{prefix}{a}`") & F.col(f"`{prefix}{b}`")).cast("int")
            for a, b in pairs
        }
    )
