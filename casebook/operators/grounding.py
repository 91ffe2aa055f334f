"""Whether the names in a document's summary occur in the document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import flag_is_one, normalise_name

HIDDEN_NAME = "redacted_person_"


def summary_names(latest: DataFrame) -> DataFrame:
    """``file_name, kind, name``: the normalised people and organisations of each current summary, placeholders of hidden people left out."""
    listed = F.concat(
        F.transform("main_people", lambda n: F.struct(F.lit("person").alias("kind"), normalise_name(n).alias("name"))),
        F.transform("main_organizations", lambda n: F.struct(F.lit("organization").alias("kind"), normalise_name(n).alias("name"))),
    )
    named = latest.select("file_name", F.inline(listed))
    return named.where((F.col("name") != "") & ~F.col("name").startswith(HIDDEN_NAME)).distinct()


def names_in_texts(names: DataFrame, docs: DataFrame) -> DataFrame:
    """``names`` with ``in_text``: whether a successfully extracted text of the file holds the name; null without such a text.

    Names travel as one list for each file, so a text meets them once and leaves no copy of
    itself behind.  Texts of files without names are dropped before the join.
    """
    lists = names.groupBy("file_name").agg(F.collect_list(F.struct("kind", "name")).alias("names"))
    texts = docs.where(flag_is_one(docs, "extraction_success")).select("file_name", normalise_name(F.col("extracted_text")).alias("text"))
    held = F.transform("names", lambda n: F.struct(n["kind"].alias("kind"), n["name"].alias("name"), F.col("text").contains(n["name"]).alias("held")))
    found = texts.join(lists, "file_name").select("file_name", F.inline(held))
    checked = found.groupBy("file_name", "kind", "name").agg(F.bool_or("held").alias("in_text"))
    return names.join(checked, ["file_name", "kind", "name"], "left")
