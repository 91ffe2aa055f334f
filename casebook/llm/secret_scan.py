"""Secret scans with DataFrame functions alone.

Fixed patterns find assigned passwords, access keys and long hex strings.  Two
character Markov models, one of random strings and one of ordinary words, then
judge every other long run of key characters by the ratio of their likelihoods.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What each kind looks like; an assignment also needs a value of six characters.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
RUN = r"[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# A run is random if its characters are this much more likely so, in nats for each pair.
MARGIN = 0.5
# Labelled samples come from at most about this many documents.
SAMPLE_DOCUMENTS = 20_000
# Match lengths are summed in blocks, so that a text with very many matches stays cheap.
_BLOCK = 256


def _total(lengths: Column, start: Column, count: Column) -> Column:
    return F.aggregate(F.slice(lengths, start, count), F.lit(0), lambda total, x: total + x)


def _with_spans(df: DataFrame, name: str, pattern: str, group: int = 0) -> DataFrame:
    """Adds ``name``: the start, end, value and whole text of every leftmost non-overlapping match, in code points."""
    text, found = F.col("_text"), F.col("_text").rlike(pattern)
    none = F.array().cast("array<string>")
    df = df.withColumns({
        "_match": F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none),
        "_value": F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).otherwise(none),
        "_gap": F.when(found, F.split(text, pattern, -1)).otherwise(none),
    })
    df = df.withColumn("_steps", F.zip_with(F.slice("_gap", 1, F.size("_match")), "_match", lambda g, m: F.length(g) + F.length(m)))
    blocks = F.sequence(F.lit(0), F.floor(F.size("_steps") / _BLOCK).cast("int"))
    df = df.withColumn("_before", F.transform(blocks, lambda b: _total(F.col("_steps"), F.lit(1), b * _BLOCK)))

    def span(match: Column, i: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        end = F.element_at("_before", block + 1) + _total(F.col("_steps"), block * _BLOCK + 1, i % _BLOCK + 1)
        return F.struct(
            (end - F.length(match)).alias("start"), F.lit(KINDS.index(name)).alias("kind"), end.alias("end"),
            F.element_at("_value", i + 1).alias("value"),
        )

    return df.withColumn(name, F.transform("_match", span)).drop("_match", "_value", "_gap", "_steps", "_before")


def base_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``assign``, ``access`` and ``hex``: the spans that the fixed patterns find."""
    df = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    df = _with_spans(df, "assign", ASSIGN, 2)
    df = df.withColumn("assign", F.filter("assign", lambda s: F.length(s["value"]) >= 6))
    return _with_spans(_with_spans(df, "access", ACCESS), "hex", HEX)


def labelled_samples(docs: DataFrame, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value, random``: what the fixed patterns find, and the ordinary words beside it.

    They are drawn from about ``documents`` documents, chosen by a hash of the text.
    """
    share = min(1.0, documents / max(1, docs.count()))
    drawn = docs.select(F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    found = base_spans(drawn)
    random = found.select(F.explode(F.concat("assign", "access", "hex")).alias("s")).select("s.value", F.lit(True).alias("random"))
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{8,}+"), F.lit(0)))
    return random.union(drawn.select(words.alias("value"), F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of characters, random over ordinary, from ``value`` and ``random``.

    Each model gives the chance of a character after another, leaning on how common
    the character is where the first was seldom seen.  Without samples of both labels every ratio is 0, and no run counts as random.
    """
    pairs = samples.where("value is not null and length(value) > 1").select(
        "random", "value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i")
    ).select("random", F.substring("value", F.col("i"), F.lit(2)).alias("pair"))
    counts = {True: {}, False: {}}
    known = pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}\z") & F.col("random").isNotNull())
    for r in known.groupBy("random", "pair").count().collect():  # at most twice the square of the alphabet
        counts[r["random"]][r["pair"]] = r["count"]
    if not counts[True] or not counts[False]:
        return [0.0] * len(ALPHABET) ** 2
    n = len(ALPHABET)
    firsts = {k: {a: sum(c.get(a + b, 0) for b in ALPHABET) for a in ALPHABET} for k, c in counts.items()}
    common = {k: {b: (sum(c.get(a + b, 0) for a in ALPHABET) + 0.5) / (sum(c.values()) + 0.5 * n) for b in ALPHABET} for k, c in counts.items()}
    chance = lambda k, a, b: (counts[k].get(a + b, 0) + 5 * common[k][b]) / (firsts[k][a] + 5)
    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in ALPHABET for b in ALPHABET]


def log_ratio(value: Column, model: list[float]) -> Column:
    """By how much ``value`` is more likely random than ordinary, in nats."""
    ratios = F.from_json(F.lit(json.dumps([round(x, 4) for x in model])), "array<double>")
    at = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    place = lambda i: (at(i) - 1) * len(ALPHABET) + at(i + 1)
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, i: total + F.element_at(ratios, place(i)))


def find_secrets(docs: DataFrame, model: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end, value), by start and then kind, in code points, end exclusive.

    ``kind`` is an index into ``KINDS``.  A run that the models call random is
    added unless a fixed pattern's match overlaps it.  A null or empty text has
    none.  All columns and rows of ``docs`` stay, whatever they hold.
    """
    names = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}  # the scan's own columns can't clash with these
    df = docs.select([F.col(f"`{c}`").alias(n) for c, n in names.items()])
    df = _with_spans(base_spans(df, names[text_col]), "random", RUN)
    df = df.withColumn("_base", F.concat("assign", "access", "hex"))
    random = F.filter("random", lambda s: (
        (log_ratio(s["value"], model) > MARGIN * (F.length(s["value"]) - 1))
        & ~F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    ))
    spans = F.array_sort(F.concat("_base", random)).alias("secrets")
    return df.select(*[F.col(n).alias(c) for c, n in names.items() if c != "secrets"], spans)


def mask(text: Column, secrets: Column) -> Column:
    """``text`` with every secret replaced by its kind in brackets; overlapping ones are replaced as one."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        name = F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
        between = F.substring(text, done["end"] + 1, s["start"] - done["end"])
        return F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            F.when(s["start"] < done["end"], done["out"]).otherwise(F.concat(done["out"], between, F.lit("["), name, F.lit("]"))).alias("out"),
        )

    finish = lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(text)
