"""The network of parties in all documents' current relationship maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import normalise_name
from casebook.operators.grounding import HIDDEN_NAME

# Evidence from the strongest to the weakest; anything else counts as the last.
EVIDENCE = ("direct", "inferred", "low")


def party(name: Column, file_name: Column) -> Column:
    """A party's normalised name.  A hidden person is known only within its document, so the file's name is added."""
    plain = normalise_name(name)
    return F.when(plain.startswith(HIDDEN_NAME), F.concat(plain, F.lit("@"), file_name)).otherwise(plain)


def relationship_edges(maps: DataFrame) -> DataFrame:
    """``source, target, relationship, doc_count`` and how many documents have direct, inferred and low evidence at best.

    ``maps`` has one current relationship map, as ``fields``, for each ``file_name``.
    """
    edges = maps.select("file_name", F.explode("fields.edges").alias("e"))
    strength = normalise_name(F.col("e.evidence_strength"))
    named = edges.where((normalise_name(F.col("e.source")) != "") & (normalise_name(F.col("e.target")) != "")).select(
        "file_name",
        party(F.col("e.source"), F.col("file_name")).alias("source"),
        party(F.col("e.target"), F.col("file_name")).alias("target"),
        normalise_name(F.col("e.relationship")).alias("relationship"),
        F.when(strength == EVIDENCE[0], 0).when(strength == EVIDENCE[1], 1).otherwise(2).alias("evidence"),
    )
    best = named.groupBy("file_name", "source", "target", "relationship").agg(F.min("evidence").alias("evidence"))
    counts = [F.count_if(F.col("evidence") == i).alias(f"{name}_docs") for i, name in enumerate(EVIDENCE)]
    return best.groupBy("source", "target", "relationship").agg(F.count("*").alias("doc_count"), *counts)


def party_types(maps: DataFrame) -> DataFrame:
    """``party, type, doc_count``: how many current maps list the party with this type."""
    listed = maps.select("file_name", F.explode("fields.entities").alias("e"))
    named = listed.select("file_name", party(F.col("e.name"), F.col("file_name")).alias("party"), normalise_name(F.col("e.type")).alias("type"))
    return named.where("party != ''").distinct().groupBy("party", "type").agg(F.count("*").alias("doc_count"))
