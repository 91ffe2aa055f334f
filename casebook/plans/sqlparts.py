"""Shared pieces of the DuckDB reference SQL that the tests compare jobs with.

These SQL queries read the same tables, registered as views under their
own names, and spell each rule out in plain SQL so that a second engine
checks the Spark jobs independently.
"""

from casebook.functions.text import UNICODE_WHITESPACE

# The white space characters Python's str.strip() removes, as an RE2 character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITESPACE) + "]"

# len: the stored length read as an int (outer spaces ignored, else null).
LEN_SQL = (
    "CASE WHEN regexp_full_match(trim(CAST({c} AS VARCHAR), ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(CAST({c} AS VARCHAR), ' ') AS INTEGER) END"
)

# doc_role: the first role rule whose keyword occurs in the lower-cased category.
ROLE_SQL = (
    "COALESCE((SELECT r.doc_role FROM role_rules r WHERE contains(lower({c}), r.keyword) "
    "ORDER BY r.rule_order LIMIT 1), 'other')"
)

# redaction_signal: glyphs in the text plus words in the lower-cased text.
SIGNAL_SQL = (
    "COALESCE((SELECT SUM(CASE WHEN t.kind = 'glyph' "
    "THEN (length({c}) - length(replace({c}, t.term, ''))) // length(t.term) "
    "ELSE (length(lower({c})) - length(replace(lower({c}), t.term, ''))) // length(t.term) END) "
    "FROM redaction_terms t), 0)"
)

# Exact mean of an integer column rounded to 2 decimals, halves away from zero.
ROUNDED_MEAN_SQL = (
    "CASE WHEN count({c}) = 0 THEN NULL ELSE "
    "CAST(sign(sum({c})) * ((abs(sum({c}))::HUGEINT * 200 + count({c})) // (2 * count({c}))) AS DOUBLE) / 100 END"
)


def length(c: str = "text_length_chars") -> str:
    return LEN_SQL.format(c=c)


def role(c: str = "d.document_category") -> str:
    return ROLE_SQL.format(c=c)


def signal(c: str = "d.extracted_text") -> str:
    return SIGNAL_SQL.format(c=c)


def rounded_mean(c: str) -> str:
    return ROUNDED_MEAN_SQL.format(c=c)
