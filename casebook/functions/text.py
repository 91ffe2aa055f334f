"""Column expressions over document text and its stored metadata.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.isspace() accepts (the highest is U+3000): what
# "strip outer white space" removes when cleaning extracted text.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
_WHITESPACE_CLASS = "[" + "".join(f"\\u{ord(ch):04x}" for ch in UNICODE_WHITESPACE) + "]"

PREVIEW_CHARS = 300
OCR_NEEDED = "OCR_NEEDED"
FILE_NOT_FOUND = "FILE_NOT_FOUND"
SENTINELS = (OCR_NEEDED, FILE_NOT_FOUND)


def parse_int(c: Column) -> Column:
    """A stored integer string read as a base-10 int.

    Outer spaces are ignored; anything else that is not an optionally signed
    run of digits, or that falls outside the int range, gives null.
    """
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("int")).cast("int")


def int_column(df: DataFrame, name: str) -> Column:
    """``name`` as an int, whether the table stores it typed or as text."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_int(F.col(name))
    return F.col(name).try_cast("int")


def text_length_int(df: DataFrame) -> Column:
    """The stored length column read as an integer (``len`` in the reports)."""
    return int_column(df, "text_length_chars")


def flag_is_one(df: DataFrame, name: str) -> Column:
    """True when a 0/1 flag column holds exactly one ('1' as text, 1 as int)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.col(name) == F.lit("1")
    return F.col(name) == F.lit(1)


def preview(text: Column, n: int = PREVIEW_CHARS) -> Column:
    """First ``n`` characters with each LF and CR replaced by a space."""
    return F.translate(F.substring(text, 1, n), "\n\r", "  ")


def normalise_line_ends(text: Column) -> Column:
    """CRLF and lone CR become LF."""
    return F.regexp_replace(text, "\r\n?", "\n")


def strip_unicode(text: Column) -> Column:
    """Strip outer white space as Python's ``str.strip()`` does."""
    return F.btrim(text, F.lit(UNICODE_WHITESPACE))


def normalise_name(c: Column) -> Column:
    """Outer white space stripped, inner runs collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(c, _WHITESPACE_CLASS + "+", " ")
    return F.lower(F.btrim(collapsed, F.lit(" ")))


def clip(text: Column, max_chars: int) -> Column:
    """First ``max_chars`` code points (``substring`` counts code points)."""
    return F.substring(text, 1, max_chars)
