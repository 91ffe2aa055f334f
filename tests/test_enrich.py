"""Enrichment building blocks: clipping, prompts, inference errors and bounded ranking."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from casebook.operators import enrich as E
from casebook.plans import enrich as J
from table_checks import assert_same_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clip_matches_reference_sql(spark, scale):
    assert_same_rows(J.clip_documents(spark, tables_dir(scale)), J.CLIP_DOCUMENTS_SQL, scale)


def test_clip_counts_code_points(spark):
    text = "\U0001F600" * 2500
    docs = spark.createDataFrame([("a.pdf", "memo", "1", text), ("b.pdf", "memo", "0", "OCR_NEEDED")],
                                 "file_name string, document_category string, extraction_success string, extracted_text string")
    rows = E.clip_documents(docs).collect()
    assert len(rows) == 1 and rows[0]["clipped_text"] == "\U0001F600" * 2000


def test_prompts_quote_the_text_and_ask_for_the_shape(spark):
    docs = spark.createDataFrame([("a.pdf", "memo", "body")], "file_name string, document_category string, clipped_text string")
    row = E.render_prompts(docs, "redaction").first()
    assert row["system_prompt"] == E.SYSTEM_PROMPT
    assert "name='a.pdf' filed-as='memo'>\nbody\n</document>" in row["user_prompt"]
    wanted = json.loads(row["user_prompt"].rsplit("send it back alone:\n", 1)[1])
    assert set(wanted) == {"level", "information_types", "mostly_hides", "limits_interpretation"}


def test_failing_client_keeps_rows_with_errors(spark):
    def factory():
        def client(system, user):
            if "boom" in user:
                raise RuntimeError("server_error: 502")
            return "{}"

        return client

    prompts = spark.createDataFrame(
        [("a.pdf", "memo", "boom"), ("b.pdf", "memo", "fine")], "file_name string, document_category string, clipped_text string"
    )
    out = {r["file_name"]: r for r in E.model_inference(E.render_prompts(prompts, "summary"), factory, "m").collect()}
    assert out["a.pdf"]["response_text"] is None and "502" in out["a.pdf"]["error"]
    assert out["b.pdf"]["response_text"] == "{}" and out["b.pdf"]["error"] is None


def test_ranking_is_dense_and_ordered(spark):
    items = spark.range(0, 1000, 1, 7).select(F.format_string("%05d", (F.col("id") * 7919) % 1000).alias("key"))
    rows = E.ranked(items, ["key"]).collect()
    assert sorted((r["rank"], r["key"]) for r in rows) == [(i, f"{i:05d}") for i in range(1000)]


DOCS = "file_name string, document_category string, extraction_success string, extracted_text string"


def test_pieces_are_bounded_and_make_up_the_text(spark):
    texts = ["", None, "short", "one two three four five " * 9, "x" * 95, "\U0001F600 " * 40, "line\n\nline\n" * 12 + "\n"]
    docs = spark.createDataFrame([(str(i), "memo", "1", t) for i, t in enumerate(texts)], DOCS)
    found = {}
    for r in sorted(E.split_documents(docs, 30).collect(), key=lambda r: r["piece"]):
        assert len(r["clipped_text"]) <= 30
        found.setdefault(r["file_name"], []).append(r["clipped_text"])
        assert r["pieces"] >= len(found[r["file_name"]])
    assert {k: "".join(v) for k, v in found.items()} == {str(i): t or "" for i, t in enumerate(texts)}


def test_whole_texts_reach_the_reply(spark, tmp_path):
    def factory():
        """Reports the made-up markers in a text, and joins answers."""

        def client(system, user):
            if "<answers>" in user:
                parts = json.loads(user.split("<answers>\n")[1].split("\n</answers>")[0])
                assert len(parts) <= E.MERGED_ANSWERS
                found = [x for p in parts for x in p["information_types"]]
            else:
                text = user.split("'>\n")[1].split("\n</document>")[0]
                if "BROKEN" in text:
                    raise RuntimeError("server_error: 502")
                if "CHATTY" in text:
                    return "Gladly!"
                found = re.findall(r"MARK\d+", text)
            return json.dumps({"level": "some", "information_types": found, "mostly_hides": "", "limits_interpretation": bool(found)})

        return client

    filler = "word " * 10
    long = "".join(f"{filler}MARK{i} " for i in range(130))
    docs = spark.createDataFrame(
        [("a", "memo", "1", long), ("a", "memo", "1", long), ("b", "memo", "1", "MARK7"), ("c", "memo", "1", long + "BROKEN " + filler),
         ("d", "memo", "1", long + "CHATTY " + filler), ("e", "memo", "1", None), ("f", "memo", "0", "MARK1")], DOCS)
    got = {}
    for r in E.ask_about_whole_texts(docs, "redaction", factory, "m", str(tmp_path / "levels"), piece_chars=60).collect():
        got.setdefault(r["file_name"], []).append(r)
    marks = lambda name: [json.loads(r["response_text"])["information_types"] for r in got[name]]
    assert marks("a") == [[f"MARK{i}" for i in range(130)]] * 2
    assert marks("b") == [["MARK7"]] and marks("e") == [[]] and set(got) == set("abcde")
    assert [r["response_text"] for n in "cd" for r in got[n]] == [None, None]
    assert got["c"][0]["error"].endswith("RuntimeError: server_error: 502") and got["c"][0]["error"].startswith("answer 1")
    assert got["d"][0]["error"].endswith("invalid_json")
