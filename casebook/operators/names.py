"""Names found in texts by how they are written, without a dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.rules import present_entities
from casebook.functions.text import flag_is_one

# A capitalised word: one upper-case letter, then lower-case ones, and no letter or digit on either side.
_WORD = r"\p{Lu}\p{Ll}++(?![\p{L}\p{Nd}])"
# Two or more such words, with one space or line feed between each two.
_NAME = rf"(?<![\p{{L}}\p{{Nd}}]){_WORD}(?:[ \n]{_WORD})++"


def names_with_documents(docs: DataFrame, patterns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``name, doc_count, entities`` for every run of two or more capitalised words in the successfully extracted texts.

    ``doc_count`` is the number of files that hold the name, and ``entities`` lists the
    dictionary entities whose pattern matches it; an empty list marks a name that the dictionary lacks.
    """
    done = docs.where(flag_is_one(docs, "extraction_success"))
    names = F.array_distinct(F.regexp_extract_all(F.translate("extracted_text", "\n", " "), F.lit(_NAME), F.lit(0)))
    held = done.select("file_name", F.explode(names).alias("name")).distinct()
    counts = held.groupBy("name").agg(F.count("file_name").alias("doc_count"))
    return counts.withColumn("entities", present_entities(F.lower("name"), patterns))
