"""Strict checks of language-model replies and the typed shapes they parse into.

A reply is valid when it is exactly one JSON object (outer white space aside)
whose keys are exactly the task's keys, each once, each value of the stated
type and never null.  Spark's JSON reader is deliberately lenient (single
quotes, trailing text, extra keys and numbers read as strings all pass), so
the check is a small vectorised pandas UDF around Python's strict parser; it
returns only a status code.  Valid replies are then parsed on the JVM with
``from_json`` against the task's schema.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions.text import strip_unicode

INVALID_JSON = "invalid_json"
WRONG_SHAPE = "wrong_shape"
VALID = "valid"
CLIENT_ERROR = "client_error"

STR = "string"
BOOL = "boolean"
STR_LIST = ("list", "string")

# Wanted reply shape per task: key -> type.  An object type is a dict of its keys.
TASK_SHAPES: dict[str, dict[str, object]] = {
    "summary": {
        "document_type": STR,
        "summary_3_sentences": STR,
        "main_people": STR_LIST,
        "main_organizations": STR_LIST,
        "key_findings": STR_LIST,
    },
    "brief": {
        "document_type": STR,
        "people": STR_LIST,
        "organizations": STR_LIST,
        "purpose": STR,
        "findings": ("list", {"text": STR, "kind": STR}),
        "corpus_role": STR,
    },
    "relationships": {
        "entities": ("list", {"name": STR, "type": STR}),
        "edges": ("list", {"source": STR, "target": STR, "relationship": STR, "evidence_strength": STR}),
        "key_relationships": STR_LIST,
    },
    "findings": {
        "claims": STR_LIST,
        "legal_significance": STR,
        "orientation": STR,
        "assumptions": STR_LIST,
        "strongest_evidence": STR,
        "weakest_evidence": STR,
    },
    "redaction": {
        "level": STR,
        "information_types": STR_LIST,
        "mostly_hides": STR,
        "limits_interpretation": BOOL,
    },
    "synthesis": {
        "clusters": STR_LIST,
        "role_contrasts": STR_LIST,
        "repeated_findings": STR_LIST,
        "audiences": STR_LIST,
        "redaction_patterns": STR,
        "insights": STR_LIST,
    },
}


def _spark_type(kind: object) -> T.DataType:
    if kind == STR:
        return T.StringType()
    if kind == BOOL:
        return T.BooleanType()
    if isinstance(kind, dict):
        return T.StructType([T.StructField(k, _spark_type(v)) for k, v in kind.items()])
    if isinstance(kind, tuple) and kind[0] == "list":
        return T.ArrayType(_spark_type(kind[1]))
    raise ValueError(f"unknown reply type {kind!r}")


def task_schema(task: str) -> T.StructType:
    """The Spark schema a valid reply of ``task`` parses into (keys in the wanted order)."""
    return _spark_type(TASK_SHAPES[task])


class _Pairs(list):
    """Key/value pairs of one JSON object, as written (duplicates kept)."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _matches(value: object, kind: object) -> bool:
    if kind == STR:
        return isinstance(value, str)
    if kind == BOOL:
        return isinstance(value, bool)
    if isinstance(kind, dict):
        return _object_matches(value, kind)
    if isinstance(kind, tuple) and kind[0] == "list":
        return isinstance(value, list) and all(_matches(v, kind[1]) for v in value)
    return False


def _object_matches(value: object, shape: dict) -> bool:
    if not isinstance(value, _Pairs):
        return False
    keys = [k for k, _ in value]
    if len(keys) != len(set(keys)) or set(keys) != set(shape):
        return False
    return all(_matches(v, shape[k]) for k, v in value)


def check_reply(task: str | None, text: str | None) -> str:
    """``valid``, ``invalid_json`` or ``wrong_shape`` for one reply text of ``task``."""
    if text is None:
        return INVALID_JSON
    try:
        parsed = json.loads(text.strip(), object_pairs_hook=_Pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return INVALID_JSON
    if not isinstance(parsed, _Pairs):
        return INVALID_JSON
    shape = TASK_SHAPES.get(task or "")
    if shape is None or not _object_matches(parsed, shape):
        return WRONG_SHAPE
    return VALID


@F.pandas_udf(T.StringType())
def _text_status(task: pd.Series, text: pd.Series) -> pd.Series:
    tasks = task.astype(object).where(task.notna(), None)
    texts = text.astype(object).where(text.notna(), None)
    return pd.Series([check_reply(t, x) for t, x in zip(tasks, texts)], dtype=object)


def reply_state(task: Column, text: Column, error: Column) -> Column:
    """``client_error`` when the client failed, else the text's ``valid`` / ``invalid_json`` / ``wrong_shape``."""
    return F.when(error.isNotNull(), F.lit(CLIENT_ERROR)).otherwise(_text_status(task, text))


def reply_error(state: Column, error: Column) -> Column:
    """The reported ``error``: the client's message, the text's problem, or null when valid."""
    return F.when(state == F.lit(CLIENT_ERROR), error).when(state != F.lit(VALID), state)


def parse_reply(text: Column, task: str) -> Column:
    """The typed struct of a (valid) reply of ``task``."""
    return F.from_json(strip_unicode(text), task_schema(task))
