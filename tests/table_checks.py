"""Helpers of the tests: the test tables, and comparison with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "manifest",
    "raw_files",
    "extracted_docs",
    "model_replies",
    "redaction_scores",
    "entity_patterns",
    "entity_pairs",
    "role_rules",
    "redaction_terms",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    if scale == "odd":
        return os.path.join(data_root(), "odd")
    return os.path.join(data_root(), scale)


def duck(scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = tables_dir(scale)
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def duck_rows(sql: str, scale: str = "sf0.01") -> list[tuple]:
    con = duck(scale)
    try:
        rows = con.execute(sql).fetchall()
    finally:
        con.close()
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df, sql: str, scale: str = "sf0.01") -> None:
    got = spark_rows(df)
    want = duck_rows(sql, scale)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g!r} != reference {w!r}"
