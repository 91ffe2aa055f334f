"""Findings that repeat across documents, also in other words.

Two findings are alike when their sets of words overlap enough.  The join that
finds them is exact.  Words are put in one order, rare ones first; two sets
that must share ``m`` words share one among the first ``size - m + 1`` of each,
so only those words are joined on.  Sets that very many others meet in one word
are joined on that word and a further one instead, and so on, since sets
that share ``m`` words share ``k`` among the first ``size - m + k``.  Two sets
are settled where they meet in their first shared words, so only the words
after these have to travel along and be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir

# Sets that are compared because of the same words; with more, a further word must agree.
TOGETHER = 200
MOST_WORDS = 4


def distinct_words(text: Column) -> Column:
    """The distinct runs of letters and decimal digits in the lower-cased text, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _rare_first(sets: DataFrame) -> DataFrame:
    """``set, words`` with a number for each word, every set's words in the same order, frequent words last."""
    words = sets.select("set", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    numbers = counts.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    ranked = words.join(numbers, "word").select("set", F.struct("n", "number").alias("w"))
    return ranked.groupBy("set").agg(F.array_sort(F.collect_list("w"))["number"].alias("words"))


def alike_sets(sets: DataFrame, min_share: float = 0.5, together: int = TOGETHER) -> DataFrame:
    """All pairs ``a < b`` of sets that share at least ``min_share`` of the words in the two together.

    ``sets`` has a ``set`` number and an array of distinct ``words``, at least one, for each set.
    """
    ensure_checkpoint_dir(sets.sparkSession)
    size = F.col("size")
    # Rounding must never ask for a word too many.
    least = F.greatest(F.ceil(min_share * size - 1e-9).cast("int"), F.lit(1))
    left = _rare_first(sets).select("set", F.size("words").alias("size"), F.col("words").alias("rest"))
    pairs, key = None, []
    for k in range(1, MOST_WORDS + 1):
        # Extend every key by a word that comes later in the set, among the first that must hold k shared words.
        at = size - F.size("rest")
        until = F.least(size, size - least + k)
        further = F.posexplode(F.slice("rest", 1, F.greatest(until - at, F.lit(0)))).alias("step", f"word{k}")
        rest = F.slice("rest", F.col("step") + 2, F.size("rest"))
        keyed = left.select("*", further).select(*key, f"word{k}", "set", "size", rest.alias("rest")).checkpoint()
        key = [*key, f"word{k}"]
        counts = keyed.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").checkpoint()
        crowded = counts.where(F.col("n") > together)
        few = keyed.join(counts.where((F.col("n") <= together) | F.lit(k == MOST_WORDS)), key, "left_semi")
        found = _alike(few, few, key, min_share)
        pairs = found if pairs is None else pairs.union(found)
        if k == MOST_WORDS or crowded.isEmpty():
            break
        left = keyed.join(crowded, key, "left_semi").checkpoint()
        # Only short sets can be alike with k words in common and no more; these are compared here.
        most = k + int(k / min_share + 1e-9)
        pairs = pairs.union(_alike(left.where(2 * size <= most), left.where(size <= most), key, min_share))
    return pairs.distinct()


def _alike(smaller: DataFrame, larger: DataFrame, key: list[str], min_share: float) -> DataFrame:
    """Pairs of alike sets whose first shared words are the ``key``, so that only the ``rest`` of their words is compared.

    Every pair is looked at from its smaller set only.  Under a key that is not
    their first shared words, two sets seem to share fewer words than they do,
    never more.
    """
    one = smaller.select(*key, F.col("set").alias("a"), F.col("size").alias("a_size"), F.col("rest").alias("a_rest"))
    other = larger.select(*key, F.col("set").alias("b"), F.col("size").alias("b_size"), F.col("rest").alias("b_rest"))
    once = (F.col("a_size") < F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a") < F.col("b")))
    enough = lambda shared: shared >= min_share * (F.col("a_size") + F.col("b_size") - shared)
    # The lengths alone rule out most pairs.
    possible = len(key) + F.least(F.size("a_rest"), F.size("b_rest"))
    shared = len(key) + F.size(F.array_intersect("a_rest", "b_rest"))
    joined = one.join(other, key).where(once & enough(possible) & enough(shared))
    return joined.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def repeated_findings(latest: DataFrame, min_share: float = 0.5, together: int = TOGETHER) -> DataFrame:
    """``file_name, finding, other_docs``: how many other files have a finding alike to this one.

    ``latest`` has one row for each file with its ``key_findings``.  Findings that
    have the same words are compared once, and files that have the same findings are counted once.
    """
    ensure_checkpoint_dir(latest.sparkSession)
    found = latest.select("file_name", F.explode("key_findings").alias("finding")).distinct()
    found = found.withColumn("words", distinct_words(F.col("finding"))).where(F.size("words") > 0).checkpoint()
    sets = found.select("words").distinct().withColumn("set", F.monotonically_increasing_id()).checkpoint()
    numbered = found.join(sets, "words").select("file_name", "finding", "set").checkpoint()

    own = numbered.groupBy("file_name").agg(F.array_sort(F.collect_set("set")).alias("sets"))
    groups = own.groupBy("sets").agg(F.count("*").alias("files")).withColumn("group", F.monotonically_increasing_id()).checkpoint()
    pairs = alike_sets(sets, min_share, together).checkpoint()
    near = pairs.union(pairs.select("b", "a")).union(sets.select("set", "set")).toDF("set", "near")
    reached = groups.select("group", "files", F.explode("sets").alias("near")).join(near, "near").select("set", "group", "files").distinct()
    # A finding is alike to itself, so its own file is among those counted.
    others = reached.groupBy("set").agg((F.sum("files") - 1).alias("other_docs"))
    return numbered.join(others, "set").select("file_name", "finding", "other_docs")
