"""Rule-driven column expressions: roles, redaction markers and entity presence.

Rules come from small configuration tables and are compiled into one
expression each, so a whole annotation is a single projection over the scan:
no join against the rule tables and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ROLE = "other"


def role_of(category: Column, rules: Sequence[tuple[int, str, str]], default: str = DEFAULT_ROLE) -> Column:
    """Role of the first rule (lowest order) whose keyword occurs in the lower-cased category.

    A null category matches nothing and gets ``default``.
    """
    lowered = F.lower(category)
    expr = None
    for _, keyword, role in sorted(rules):
        cond = F.coalesce(lowered.contains(F.lit(keyword)), F.lit(False))
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def occurrences(text: Column, term: str) -> Column:
    """Non-overlapping occurrences of the literal ``term``; 0 for null text.

    Removing every occurrence shortens the text by ``len(term)`` characters per
    occurrence, which Spark computes without a regular expression.
    """
    if not term:
        raise ValueError("a redaction term must not be empty")
    removed = F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))
    return F.coalesce((removed / F.lit(len(term))).cast("int"), F.lit(0))


def redaction_counts(text: Column, text_lower: Column, terms: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """``(black_box_count, redaction_word_hits)`` for the given ``(term, kind)`` rows.

    Glyph terms are counted in the original text, word terms in the
    lower-cased text.
    """
    glyphs = [occurrences(text, term) for term, kind in terms if kind == "glyph"]
    words = [occurrences(text_lower, term) for term, kind in terms if kind != "glyph"]
    return _sum_or_zero(glyphs), _sum_or_zero(words)


def redaction_signal(text: Column, text_lower: Column, terms: Iterable[tuple[str, str]]) -> Column:
    boxes, words = redaction_counts(text, text_lower, list(terms))
    return (boxes + words).cast("int")


def _sum_or_zero(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(0)
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("int")


# A pattern made only of literal alternatives (no regular-expression operators
# other than "|") matches exactly when one alternative occurs as a substring.
_LITERAL_ALTERNATION = re.compile(r"[^\\.^$*+?()\[\]{}|]+(\|[^\\.^$*+?()\[\]{}|]+)*")


def literal_alternatives(pattern: str) -> list[str] | None:
    """The alternatives of a purely literal pattern, else None."""
    if _LITERAL_ALTERNATION.fullmatch(pattern):
        return pattern.split("|")
    return None


def entity_present(text_lower: Column, pattern: str) -> Column:
    """True when the unanchored regular expression matches somewhere; false for null text.

    Literal alternatives are tested with substring search, which is exact for
    an unanchored match and much cheaper than a regular expression over a
    long text; any other pattern runs as a Java regular expression.
    """
    literals = literal_alternatives(pattern)
    if literals is None:
        return F.coalesce(text_lower.rlike(pattern), F.lit(False))
    found = text_lower.contains(F.lit(literals[0]))
    for literal in literals[1:]:
        found = found | text_lower.contains(F.lit(literal))
    return F.coalesce(found, F.lit(False))


def entity_flag_columns(text_lower: Column, patterns: Iterable[tuple[str, str, str]], prefix: str = "has_") -> dict[str, Column]:
    """One boolean presence column per dictionary entity, named ``prefix + entity``."""
    return {f"{prefix}{entity}": entity_present(text_lower, pattern) for entity, pattern, _ in patterns}


def entity_candidates(text_lower: Column, patterns: Iterable[tuple[str, str, str]]) -> Column:
    """Array with each entity's name where present and null elsewhere, in dictionary order."""
    candidates = [F.when(entity_present(text_lower, pattern), F.lit(entity)) for entity, pattern, _ in patterns]
    if not candidates:
        return F.array().cast("array<string>")
    return F.array(*candidates)


def present_entities(text_lower: Column, patterns: Iterable[tuple[str, str, str]]) -> Column:
    """Array of the entity names present, in dictionary (name) order.

    Nulls are removed with a set difference (entity names are unique), which
    stays inside generated code, unlike a lambda filter.
    """
    return F.array_except(entity_candidates(text_lower, patterns), F.array(F.lit(None).cast("string")))
