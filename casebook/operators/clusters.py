"""Groups of documents with similar wording."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import flag_is_one
from casebook.session import ensure_checkpoint_dir

# Words are hashed to this many places; two words rarely share one, and no word is left out.
PLACES = 1 << 18
STARTS = 4
LEADING_WORDS = 10


def words_of_longest_text(docs: DataFrame) -> DataFrame:
    """``file_name, words``: the words, lower-cased letters only, of each file's longest extracted text.

    Of texts of equal length the first by code point counts.  Texts are only compared, and moved between
    tasks for it, where a file has different ones of the same length.
    """
    text, key = F.col("extracted_text"), ["file_name", "length"]
    done = docs.where(flag_is_one(docs, "extraction_success")).select("file_name", "extracted_text", F.length(text).alias("length"))
    digest = F.sha2(text.cast("binary"), 256).alias("digest")
    tied = done.select(*key, digest).groupBy(*key).agg(F.count_distinct("digest").alias("n")).where("n > 1").select(*key)
    first = done.join(tied, key, "left_semi").groupBy(*key).agg(F.min("extracted_text").alias("first"))
    preferred = first.select(*key, F.sha2(F.col("first").cast("binary"), 256).alias("preferred"))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)).alias("words")
    rows = done.select(*key, digest, words).join(preferred, key, "left").where("preferred is null or preferred = digest")
    return rows.groupBy("file_name").agg(F.max_by("words", "length").alias("words"))


def cluster_by_wording(texts: DataFrame, k: int = 5, places: int = PLACES, starts: int = STARTS) -> DataFrame:
    """``texts``, which has an array of ``words`` in each row, with ``cluster``: one of ``k`` groups, numbered from 0.

    Rows become vectors of word counts, weighted by how rare a word is and scaled
    to length 1; k-means splits them.  A single run can end in a poor split, so the
    best of ``starts`` runs counts.  With fewer than ``k`` different vectors there is one group for each.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    one = texts.withColumn("cluster", F.lit(0))
    if texts.isEmpty():
        return one
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=places).transform(texts)
    weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(weighted).drop("counts", "weights")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    # A word that weighs nothing is in all rows, so equal vectors are also stored alike.
    k = vectors.select(F.xxhash64("features")).distinct().limit(k).count()
    if k == 1:
        vectors.unpersist()
        return one
    models = [KMeans(k=k, seed=seed, predictionCol="found").fit(vectors) for seed in range(1, starts + 1)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    # Clusters without rows leave no gap in the numbers.
    used = [i for i, size in enumerate(best.summary.clusterSizes) if size]
    number = F.array_position(F.array(*map(F.lit, used)), F.col("found")).cast("int") - 1
    found = best.transform(vectors).withColumn("cluster", number).drop("features", "found").checkpoint()
    vectors.unpersist()
    return found


def describe_clusters(clustered: DataFrame, leading: int = LEADING_WORDS) -> DataFrame:
    """``cluster, documents, leading_words``: the words held by a greater share of the cluster than of all documents, by that lead."""
    sizes = clustered.groupBy("cluster").agg(F.count("*").alias("documents"))
    total = F.sum("documents").over(Window.partitionBy())
    held = clustered.select("cluster", F.explode(F.array_distinct("words")).alias("word")).groupBy("cluster", "word").agg(F.count("*").alias("n"))
    everywhere = held.groupBy("word").agg(F.sum("n").alias("all"))
    sized = sizes.withColumn("total", total)
    lead = F.col("n") / F.col("documents") - F.col("all") / F.col("total")
    led = held.join(everywhere, "word").join(F.broadcast(sized), "cluster").withColumn("lead", lead).where("lead > 0")
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(F.col("lead").desc(), "word"))
    top = led.withColumn("place", place).where(F.col("place") <= leading).groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("leading_words")
    )
    return sizes.join(top, "cluster", "left").withColumn("leading_words", F.coalesce("leading_words", F.array().cast("array<string>")))
