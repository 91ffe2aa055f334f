"""Language-model enrichment as Spark jobs.

* :func:`clip_documents` chooses successfully extracted rows (sentinels are
  never sent) and keeps the first characters of each text.
* :func:`render_prompts` builds the fixed system message and the per-document
  user message with built-in string functions.
* :func:`model_inference` sends one two-message request per row from the
  executors.  The client is created once per partition by a factory (so
  credentials are read on the executor, never carried in a column), and a
  failure becomes the row's ``error``.  Calls are side effects in a lazy
  plan: jobs write the replies out once and parse the stored copy.
* :func:`ask_about_whole_texts` sends long texts in pieces that a request can
  hold and has the model merge its answers, so no part of a text is left out.
* :func:`synthesize` reduces many summaries to one synthesis in levels of
  bounded, deterministically ordered groups.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.functions.replies import TASK_SHAPES, VALID, reply_error, reply_state
from casebook.functions.text import clip, flag_is_one
from casebook.operators.graph import dense_ids

Client = Callable[[str, str], str]
ClientFactory = Callable[[], Client]

MAX_CHARS = 2000
# The most characters of a text in one request, and the most answers merged by one.
PIECE_CHARS = 12_000
MERGED_ANSWERS = 10

SYSTEM_PROMPT = (
    "You catalogue case files. Base every field on the pages shown, leave out what they do not say, "
    "and note where black bars or poor scans hide words. Your reply is parsed by a program: send JSON only."
)

# What each task's fields are for; the fields themselves come from TASK_SHAPES.
TASK_INSTRUCTIONS = {
    "summary": "Write the catalogue entry of this file, short enough to read in a list.",
    "brief": "Introduce this file to a colleague who will decide whether to read it. Label each finding by how firmly the file claims it.",
    "relationships": (
        "Draw this file as a network: its parties and places, and who is tied to whom. Grade each tie by how directly "
        "the file supports it. Number people whose names are blacked out, as REDACTED_PERSON_1 and on."
    ),
    "findings": "Weigh this file's case: what it claims, what follows in law, what it takes for granted, and which proof carries or fails it.",
    "redaction": "Judge what the black bars in this file take from a reader.",
    "synthesis": "Below are catalogue entries or earlier overviews. Write one overview that accounts for all of them.",
}


def _shape_text(kind: object) -> object:
    if kind == "string":
        return "..."
    if kind == "boolean":
        return True
    if isinstance(kind, dict):
        return {k: _shape_text(v) for k, v in kind.items()}
    if isinstance(kind, tuple):
        return [_shape_text(kind[1])]
    raise ValueError(kind)


def wanted_shape(task: str) -> str:
    """The JSON shape asked for, written out from the task's keys and types."""
    return "Fill in this object and send it back alone:\n" + json.dumps(_shape_text(TASK_SHAPES[task]), indent=2)


def clip_documents(docs: DataFrame, max_chars: int | None = MAX_CHARS) -> DataFrame:
    """Successfully extracted rows with the first ``max_chars`` code points of their text, or all of it for None."""
    chosen = docs.where(flag_is_one(docs, "extraction_success"))
    text = F.col("extracted_text")
    return chosen.select("file_name", "document_category", (text if max_chars is None else clip(text, max_chars)).alias("clipped_text"))


def render_prompts(clipped: DataFrame, task: str) -> DataFrame:
    """Adds ``task``, ``system_prompt`` and ``user_prompt`` (file name, category, quoted text, wanted shape)."""
    user = F.concat(
        F.lit("<document name='"),
        F.coalesce(F.col("file_name"), F.lit("")),
        F.lit("' filed-as='"),
        F.coalesce(F.col("document_category"), F.lit("")),
        F.lit("'>\n"),
        F.coalesce(F.col("clipped_text"), F.lit("")),
        F.lit("\n</document>\n\n"),
        F.lit(TASK_INSTRUCTIONS[task] + "\n" + wanted_shape(task)),
    )
    return clipped.withColumns(
        {"task": F.lit(task), "system_prompt": F.lit(SYSTEM_PROMPT), "user_prompt": user}
    )


def split_documents(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The text of every successfully extracted row in pieces of at most ``piece_chars`` code points.

    Returns ``document`` (a number for the row), ``piece`` (from 0), ``pieces``,
    ``file_name``, ``document_category`` and ``clipped_text``.  The pieces joined are
    the text; cuts are made before white space where there is any.  An empty or null text is one empty piece.
    """
    whole = clip_documents(docs, None).withColumn("document", F.monotonically_increasing_id())
    cut = F.lit(rf"(?s).{{1,{piece_chars}}}(?=\s|\z)|.{{1,{piece_chars}}}")
    found = F.when(F.length("clipped_text") > 0, F.regexp_extract_all("clipped_text", cut, F.lit(0))).otherwise(F.array(F.lit("")))
    parts = whole.select("document", "file_name", "document_category", found.alias("_found"))
    return parts.select(
        "document", "file_name", "document_category", F.size("_found").alias("pieces"), F.posexplode("_found").alias("piece", "clipped_text")
    )


INFERENCE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("document_category", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("response_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _call_model(client_factory: ClientFactory, model: str, keep: tuple[str, ...]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = None
        for batch in batches:
            out = {name: [] for name in INFERENCE_SCHEMA.fieldNames()}
            for row in batch.itertuples(index=False):
                requested = dt.datetime.now(dt.timezone.utc)
                text, error = None, None
                try:
                    if client is None:
                        client = client_factory()
                    text = client(row.system_prompt, row.user_prompt)
                    if not isinstance(text, str):
                        raise TypeError("the client returned no text")
                except Exception as exc:
                    text, error = None, f"{type(exc).__name__}: {exc}"
                out["file_name"].append(row.file_name)
                out["document_category"].append(row.document_category)
                out["task"].append(row.task)
                out["model"].append(model)
                out["requested_at"].append(requested)
                out["received_at"].append(dt.datetime.now(dt.timezone.utc))
                out["response_text"].append(text)
                out["error"].append(error)
            yield pd.DataFrame(out | {name: batch[name].to_numpy() for name in keep})

    return run


def model_inference(
    prompts: DataFrame, client_factory: ClientFactory, model: str, max_parallel: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One request per row, sent from the executors; failures become per-row errors.

    ``max_parallel`` bounds concurrent requests by the number of partitions.
    The columns in ``keep`` follow the reply's own.
    """
    chosen = prompts.select("file_name", "document_category", "task", "system_prompt", "user_prompt", *keep)
    if max_parallel:
        chosen = chosen.repartition(max_parallel)
    schema = T.StructType(INFERENCE_SCHEMA.fields + [prompts.schema[name] for name in keep])
    return chosen.mapInPandas(_call_model(client_factory, model, keep), schema)


def _merge_prompts(answers: DataFrame, task: str) -> DataFrame:
    """One request for each group of a document's consecutive answers."""
    groups = answers.groupBy("document", F.floor(F.col("piece") / MERGED_ANSWERS).cast("int").alias("piece")).agg(
        F.first("file_name").alias("file_name"),
        F.first("document_category").alias("document_category"),
        F.ceil(F.first("pieces") / MERGED_ANSWERS).cast("int").alias("pieces"),
        F.sort_array(F.collect_list(F.struct("piece", "response_text"))).alias("_answers"),
    )
    user = F.concat(
        F.lit("These answers describe consecutive parts of one file.\n<answers>\n["),
        F.array_join("_answers.response_text", ",\n"),
        F.lit("]\n</answers>\n\nMerge them into one answer for the whole file that leaves out nothing of weight.\n"),
        F.lit(TASK_INSTRUCTIONS[task] + "\n" + wanted_shape(task)),
    )
    return groups.withColumns({"task": F.lit(task), "system_prompt": F.lit(SYSTEM_PROMPT), "user_prompt": user}).drop("_answers")


def ask_about_whole_texts(
    docs: DataFrame,
    task: str,
    client_factory: ClientFactory,
    model: str,
    work_root: str,
    max_parallel: int | None = None,
    piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """One reply for every successfully extracted row, drawn from its whole text.

    Each piece of a text is one request.  The answers for a text of several
    pieces are merged by further requests, level by level, until one is left.
    Where one of them fails or is not of the wanted shape, the row gets an error that
    names it instead of an answer that lacks a part.  Replies are stored once per level below ``work_root``.
    """
    spark, keep = docs.sparkSession, ("document", "piece", "pieces")
    part = F.format_string("This is part %d of %d of the file.\n", F.col("piece") + 1, F.col("pieces"))
    asked = render_prompts(split_documents(docs, piece_chars), task)
    asked = asked.withColumn("user_prompt", F.when(F.col("pieces") > 1, F.concat(part, "user_prompt")).otherwise(F.col("user_prompt")))
    if not max_parallel:
        asked = asked.repartition("document", "piece")  # the pieces of a long text are asked about side by side
    columns, done, level = INFERENCE_SCHEMA.fieldNames(), [], 0
    while True:
        target = f"{work_root}/level-{level:02d}"
        model_inference(asked, client_factory, model, max_parallel, keep).write.parquet(target)
        stored = spark.read.parquet(target)
        done.append(stored.where("pieces = 1").select(columns))
        state = reply_state(F.col("task"), F.col("response_text"), F.col("error"))
        answers = stored.where("pieces > 1").withColumn("_state", state)
        if answers.isEmpty():
            return reduce(DataFrame.unionByName, done)
        problem = F.concat(
            F.format_string("answer %d of %d: ", F.col("piece") + 1, F.col("pieces")), reply_error(F.col("_state"), F.col("error"))
        )
        failed = answers.where(F.col("_state") != VALID).withColumns({"response_text": F.lit(None).cast("string"), "error": problem})
        first = failed.groupBy("document").agg(F.min_by(F.struct(*columns), "piece").alias("_first"))
        done.append(first.select("_first.*"))
        asked = _merge_prompts(answers.join(first.select("document"), "document", "left_anti"), task)
        level += 1


def with_reply_ids(replies: DataFrame) -> DataFrame:
    """Adds a ``reply_id`` unique within the DataFrame (stable once the replies are stored)."""
    return replies.withColumn("reply_id", F.monotonically_increasing_id())


def ranked(items: DataFrame, order_cols: list[str]) -> DataFrame:
    """Adds a dense 0-based ``rank`` in ``order_cols`` order (see :func:`graph.dense_ids`)."""
    return dense_ids(items, order_cols)


def synthesize(
    items: DataFrame,
    client_factory: ClientFactory,
    model: str,
    work_root: str,
    fan_in: int = 20,
    max_levels: int = 12,
) -> DataFrame:
    """Reduce ``key, text`` items to one synthesis reply by levels of bounded groups.

    At each level the items are ranked by key, cut into groups of at most
    ``fan_in`` consecutive items, and every group becomes one synthesis
    request; the replies (stored once per level) are the next level's items.
    Returns the stored replies of the last level (one row) with ``level``
    and ``inputs`` (items in its group).
    """
    spark = items.sparkSession
    current = items.select("key", "text")
    for level in range(max_levels):
        numbered = ranked(current, ["key"])
        groups = numbered.groupBy((F.col("rank") / F.lit(fan_in)).cast("long").alias("group")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "key", "text"))).alias("members")
        )
        body = F.concat_ws("\n\n", F.transform("members", lambda m: F.concat(F.lit("ITEM "), m["key"], F.lit(":\n"), m["text"])))
        prompts = groups.select(
            F.format_string("%012d", F.col("group")).alias("file_name"),
            F.lit(None).cast("string").alias("document_category"),
            F.lit("synthesis").alias("task"),
            F.lit(SYSTEM_PROMPT).alias("system_prompt"),
            F.concat(F.lit(TASK_INSTRUCTIONS["synthesis"] + "\n\n"), body, F.lit("\n\n" + wanted_shape("synthesis"))).alias("user_prompt"),
            F.size("members").alias("inputs"),
        )
        replies = model_inference(prompts, client_factory, model).join(
            prompts.select("file_name", "inputs"), "file_name"
        )
        target = f"{work_root}/level-{level:02d}"
        replies.withColumn("level", F.lit(level)).write.parquet(target)
        stored = spark.read.parquet(target)
        if stored.limit(2).count() <= 1:
            return stored
        # The items of a group without a valid reply go on to the next level as they are.
        valid = reply_state(F.col("task"), F.col("response_text"), F.col("error")) == VALID
        failed = stored.where(~valid).select(F.col("file_name").cast("long").alias("group"))
        again = numbered.withColumn("group", (F.col("rank") / F.lit(fan_in)).cast("long")).join(failed, "group", "left_semi")
        current = stored.where(valid).select(F.col("file_name").alias("key"), F.col("response_text").alias("text")).union(
            again.select("key", "text")
        )
    raise RuntimeError(f"synthesis did not reduce to one reply in {max_levels} levels")
