"""Model replies: validation, parsing, current answers and delivery reports.

Deliveries of one ``reply_id`` are identical copies, so each job removes
them with a keyed aggregate.  Where a job only needs counts, the reply is
checked before the shuffle and only its short status crosses the network;
the reply text is shuffled only by jobs that return parsed fields.
Per-document "latest reply" choices are ``max_by`` aggregates, which combine
map-side, so a document asked about in a large share of all rows never piles
up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casebook.functions import replies as RF
from casebook.functions import rules as RU
from casebook.functions.text import normalise_name, strip_unicode


def with_state(replies: DataFrame) -> DataFrame:
    """Adds ``state``: client_error, valid, invalid_json or wrong_shape."""
    return replies.withColumn("state", RF.reply_state(F.col("task"), F.col("response_text"), F.col("error")))


def distinct_replies(replies: DataFrame, task: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per ``reply_id`` (repeated deliveries are identical copies).

    Because copies are identical, removing duplicate rows of the chosen
    columns is the same as keeping one row per reply id; as a grouping on
    the row itself it stays a hash aggregate that also combines map-side.
    """
    chosen = replies if task is None else replies.where(F.col("task") == F.lit(task))
    if columns is not None:
        chosen = chosen.select(*columns)
    return chosen.distinct()


def parsed_replies(replies: DataFrame, task: str, keep: list[str]) -> DataFrame:
    """One row per distinct reply of ``task``: ``keep`` columns, ``fields`` struct (null unless valid), ``error``."""
    needed = list(dict.fromkeys(["reply_id", *keep, "task", "response_text", "error"]))
    unique = with_state(distinct_replies(replies, task, needed))
    fields = F.when(F.col("state") == F.lit(RF.VALID), RF.parse_reply(F.col("response_text"), task))
    return unique.select(*keep, fields.alias("fields"), RF.reply_error(F.col("state"), F.col("error")).alias("error"))


def parse_task(replies: DataFrame, task: str, keep: list[str], trailing: list[str] | None = None) -> DataFrame:
    """``keep`` columns, then every field of ``task`` flattened, then ``trailing`` and ``error``."""
    parsed = parsed_replies(replies, task, keep + (trailing or []))
    names = list(RF.TASK_SHAPES[task])
    return parsed.select(*keep, *[F.col(f"fields.{n}").alias(n) for n in names], *(trailing or []), "error")


def explode_valid(replies: DataFrame, task: str, list_field: str, index_name: str, value_name: str | None, keep: list[str]) -> DataFrame:
    """One row per element of ``list_field`` of each valid reply, with its 0-based position."""
    parsed = parsed_replies(replies, task, keep).where(F.col("error").isNull())
    exploded = parsed.select(*keep, "fields", F.posexplode(F.col(f"fields.{list_field}")).alias(index_name, "_item"))
    if value_name:
        return exploded.select(*keep, index_name, F.col("_item").alias(value_name), "fields")
    return exploded.select(*keep, index_name, "_item", "fields")


def latest_valid(replies: DataFrame, task: str, key: str = "file_name") -> DataFrame:
    """Per ``key``: the valid reply of ``task`` with the greatest received_at, then reply_id.

    Returns ``key, reply_id, received_at, document_category, fields``.  The
    check runs on every delivery before the aggregate; only the winners'
    texts are parsed.
    """
    chosen = with_state(
        replies.where((F.col("task") == F.lit(task)) & F.col(key).isNotNull() & F.col("error").isNull())
    ).where(F.col("state") == F.lit(RF.VALID))
    order = F.struct("received_at", "reply_id")
    winner = F.max_by(F.struct("reply_id", "received_at", "document_category", "response_text"), order)
    best = chosen.groupBy(key).agg(winner.alias("w"))
    return best.select(
        key,
        F.col("w.reply_id").alias("reply_id"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.document_category").alias("document_category"),
        RF.parse_reply(F.col("w.response_text"), task).alias("fields"),
    )


def latest_of_tasks(replies: DataFrame, tasks: list[str]) -> DataFrame:
    """``file_name`` and, for each task, the parsed fields of its latest valid reply about the file, null without one.

    All tasks are settled in one aggregate, so the replies are shuffled once.
    """
    asked = replies.where(F.col("task").isin(tasks) & F.col("file_name").isNotNull() & F.col("error").isNull())
    valid = with_state(asked).where(F.col("state") == F.lit(RF.VALID))
    newest = lambda task: F.max_by("response_text", F.when(F.col("task") == task, F.struct("received_at", "reply_id")))
    best = valid.groupBy("file_name").agg(*[newest(task).alias(task) for task in tasks])
    return best.select("file_name", *[RF.parse_reply(F.col(task), task).alias(task) for task in tasks])


def latest_summaries(replies: DataFrame) -> DataFrame:
    """Each document's current summary, flattened."""
    best = latest_valid(replies, "summary")
    names = list(RF.TASK_SHAPES["summary"])
    return best.select(
        "file_name", "reply_id", "received_at", "document_category", *[F.col(f"fields.{n}").alias(n) for n in names]
    )


def summary_records(latest: DataFrame) -> DataFrame:
    """JSON Lines record shape: file name, category and the nested summary."""
    names = list(RF.TASK_SHAPES["summary"])
    return latest.select("file_name", "document_category", F.struct(*names).alias("summary"))


def reply_states(replies: DataFrame) -> DataFrame:
    """One row per (task, model, file_name, reply_id): its state, deliveries and time span.

    The state is computed before the shuffle and travels as a small integer
    code, so only short fixed-width columns move and the aggregate stays a
    hash aggregate.  Copies of one reply_id are identical, so grouping by the
    file name as well changes no group.
    """
    coded = with_state(replies).withColumn(
        "_code",
        F.when(F.col("state") == F.lit(RF.VALID), F.lit(0))
        .when(F.col("state") == F.lit(RF.INVALID_JSON), F.lit(1))
        .when(F.col("state") == F.lit(RF.WRONG_SHAPE), F.lit(2))
        .otherwise(F.lit(3)),
    )
    per_reply = coded.groupBy("task", "model", "file_name", "reply_id").agg(
        F.max("_code").alias("_code"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("requested_at").alias("requested_at"),
        F.max("received_at").alias("received_at"),
    )
    names = F.when(F.col("_code") == 0, F.lit(RF.VALID)).when(F.col("_code") == 1, F.lit(RF.INVALID_JSON))
    names = names.when(F.col("_code") == 2, F.lit(RF.WRONG_SHAPE)).otherwise(F.lit(RF.CLIENT_ERROR))
    return per_reply.withColumn("state", names).drop("_code")


def error_report(replies: DataFrame) -> DataFrame:
    """Per (task, model): requests, deliveries, client errors, invalid and valid replies."""
    per_reply = reply_states(replies)
    state = F.col("state")
    return per_reply.groupBy("task", "model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("deliveries").alias("deliveries"),
        F.count_if(state == F.lit(RF.CLIENT_ERROR)).alias("client_errors"),
        F.count_if(state.isin(RF.INVALID_JSON, RF.WRONG_SHAPE)).alias("invalid"),
        F.count_if(state == F.lit(RF.VALID)).alias("valid"),
    )


def retry_counts(replies: DataFrame) -> DataFrame:
    """Per (file name, task): requests, usable answers, first request and last reply."""
    per_reply = reply_states(replies.where(F.col("file_name").isNotNull()))
    return per_reply.groupBy("file_name", "task").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("state") == F.lit(RF.VALID)).alias("valid_replies"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("received_at").alias("last_received_at"),
    )


def people_mentions(latest: DataFrame) -> DataFrame:
    """Per normalised person name: documents whose current summary names them."""
    names = latest.select("file_name", F.explode("main_people").alias("raw")).select(
        "file_name", normalise_name(F.col("raw")).alias("person")
    )
    distinct = names.where(F.col("person") != F.lit("")).dropDuplicates(["file_name", "person"])
    return distinct.groupBy("person").agg(F.count(F.lit(1)).alias("doc_count"))


PERSON_KIND = "person"
ORGANIZATION_KIND = "organization"
PEOPLE_COMPARISON_SCHEMA = (
    "entity string, docs_compared bigint, both_count bigint, dictionary_only_count bigint, "
    "model_only_count bigint, agreement double"
)


def _names_match(pattern: str):
    return lambda name: RU.entity_present(normalise_name(name), pattern)


def people_vs_dictionary(latest: DataFrame, docs: DataFrame, patterns) -> DataFrame:
    """People named in current summaries against the dictionary's person entities (see :func:`names_vs_dictionary`)."""
    return names_vs_dictionary(latest, docs, patterns, "main_people", PERSON_KIND)


def organizations_vs_dictionary(latest: DataFrame, docs: DataFrame, patterns) -> DataFrame:
    """Organisations named in current summaries against the dictionary's organisation entities."""
    return names_vs_dictionary(latest, docs, patterns, "main_organizations", ORGANIZATION_KIND)


def names_vs_dictionary(latest: DataFrame, docs: DataFrame, patterns, names_column: str, kind: str) -> DataFrame:
    """Per dictionary entity of ``kind``: where the model's summaries and the dictionary agree.

    Compared are the documents that have a current summary (``latest``) and
    at least one stored row in ``docs``.  In such a document an entity is
    *found in the text* when its pattern matches the lower-cased text of any
    of the file's rows, and *named by the model* when its pattern matches one
    of the names in the summary's ``names_column`` after normalising case
    and spacing.  Each entity gets the number of compared documents, the
    documents where both sides hold it, where only the dictionary does, where
    only the model does, and the agreement
    ``both / (both + dictionary only + model only)`` (null when neither side
    ever holds it).

    The text is reduced to one boolean per entity before any shuffle and the
    flags of repeated file rows combine map-side with ``max``, so a file
    stored many times costs one partial row per task.
    """
    chosen = [(e, p, k) for e, p, k in patterns if k == kind]
    spark = docs.sparkSession
    if not chosen:
        return spark.createDataFrame([], PEOPLE_COMPARISON_SCHEMA)
    lowered = F.lower(F.col("extracted_text"))
    flags = [RU.entity_present(lowered, p).alias(f"_t{i}") for i, (_, p, _) in enumerate(chosen)]
    per_file = (
        docs.where(F.col("file_name").isNotNull())
        .select("file_name", *flags)
        .groupBy("file_name")
        .agg(*[F.max(f"_t{i}").alias(f"_t{i}") for i in range(len(chosen))])
    )
    no_entity = F.array(F.lit(None).cast("string"))
    in_text = F.array_except(
        F.array(*[F.when(F.col(f"_t{i}"), F.lit(e)) for i, (e, _, _) in enumerate(chosen)]), no_entity
    )
    text_hits = per_file.select("file_name", in_text.alias("text_set"))
    named = F.array_except(
        F.array(*[F.when(F.exists(names_column, _names_match(p)), F.lit(e)) for e, p, _ in chosen]), no_entity
    )
    model_hits = latest.where(F.col("file_name").isNotNull()).select("file_name", named.alias("model_set"))
    joined = text_hits.join(model_hits, "file_name")
    # Position 0 is a marker counting the document; then the text's entities, then the model's extra ones.
    model_only = F.array_except("model_set", "text_set")
    tagged = joined.select(
        "text_set",
        "model_set",
        F.posexplode(F.concat(no_entity, F.col("text_set"), model_only)).alias("_pos", "entity"),
    )
    outcome = (
        F.when(F.col("_pos") == 0, F.lit("doc"))
        .when(F.col("_pos") > F.size("text_set"), F.lit("model_only"))
        .when(F.array_contains("model_set", F.col("entity")), F.lit("both"))
        .otherwise(F.lit("dictionary_only"))
    )
    counts = tagged.select("entity", outcome.alias("outcome")).groupBy("entity").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("outcome") == "both").alias("both_count"),
        F.count_if(F.col("outcome") == "dictionary_only").alias("dictionary_only_count"),
        F.count_if(F.col("outcome") == "model_only").alias("model_only_count"),
    )
    # The chosen entities plus a null marker row that picks up the compared-document total.
    dictionary = spark.createDataFrame([(e,) for e, _, _ in chosen] + [(None,)], "entity string")
    filled = dictionary.join(F.broadcast(counts), dictionary["entity"].eqNullSafe(counts["entity"]), "left").select(
        dictionary["entity"],
        F.coalesce(counts["_rows"], F.lit(0)).alias("_rows"),
        *[F.coalesce(counts[c], F.lit(0)).alias(c) for c in ("both_count", "dictionary_only_count", "model_only_count")],
    )
    total = F.max(F.when(F.col("entity").isNull(), F.col("_rows"))).over(Window.partitionBy())
    seen = F.col("both_count") + F.col("dictionary_only_count") + F.col("model_only_count")
    return (
        filled.withColumn("docs_compared", total)
        .where(F.col("entity").isNotNull())
        .select(
            "entity",
            F.col("docs_compared").cast("long").alias("docs_compared"),
            F.col("both_count").cast("long").alias("both_count"),
            F.col("dictionary_only_count").cast("long").alias("dictionary_only_count"),
            F.col("model_only_count").cast("long").alias("model_only_count"),
            F.when(seen > 0, F.col("both_count") / seen).alias("agreement"),
        )
    )


def latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (task, model): distinct requests and approximate p50 / p95 latency in seconds."""
    latency = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    per_reply = replies.select("task", "model", "reply_id", latency.alias("latency")).groupBy(
        "task", "model", "reply_id"
    ).agg(F.first("latency").alias("latency"))
    q = F.percentile_approx("latency", [0.5, 0.95], accuracy)
    return per_reply.groupBy("task", "model").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "task", "model", "requests", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds")
    )


def normalised_level(level) -> F.Column:
    return F.lower(strip_unicode(level))
