"""Stored tables that grow by whole loads.

Every write to a table goes into a folder of its own, ``load=1``, ``load=2``
and so on, with Spark's ordinary writers.  Spark leaves a ``_SUCCESS`` file in a
folder once all of it is written, and readers pass over folders without one, so
a write that stops half-way is never seen.  Nothing is changed or deleted: a
table that is replaced is read from its newest load alone, and a table with a
key takes the rows of each key from the newest load that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _loads(spark: SparkSession, root: str) -> dict[int, bool]:
    """The loads below ``root``, and whether each is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(path(root))]
    return {int(n[5:]): fs.exists(path(f"{root}/{n}/_SUCCESS")) for n in names if n.startswith("load=")}


def complete(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the complete loads, in order."""
    return sorted(n for n, done in _loads(spark, root).items() if done)


def next_folder(spark: SparkSession, root: str) -> str:
    """A new load's folder below ``root``, to be written by a Spark writer, which refuses a folder that another run has taken."""
    return f"{root}/load={max(_loads(spark, root), default=0) + 1}"


def newest_folder(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete load, or ``root`` itself if it is a plain folder without loads."""
    done = complete(spark, root)
    return f"{root}/load={done[-1]}" if done else root


def append(rows: DataFrame, root: str) -> None:
    """Store ``rows`` as Parquet in a new load."""
    rows.write.parquet(next_folder(rows.sparkSession, root))


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table; unlike one made from an empty list, it starts no Python workers."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete loads, with the number of their ``load``."""
    full = T.StructType([*schema.fields, T.StructField("load", T.IntegerType())])
    done = complete(spark, root)
    if not done:
        return _no_rows(spark, full)
    return spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/load={n}" for n in done])


def read_newest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest complete load."""
    done = complete(spark, root)
    return spark.read.schema(schema).parquet(f"{root}/load={done[-1]}") if done else _no_rows(spark, schema)


def read_by_key(spark: SparkSession, root: str, schema: T.StructType, key: str) -> DataFrame:
    """For each value of ``key`` the rows of the newest load that holds it; rows without a key all stay.

    Only the keys of later loads are looked up, so while those are few the first load is read without a shuffle.
    """
    rows, done = read_all(spark, root, schema), complete(spark, root)
    if len(done) < 2:
        return rows.drop("load")
    later = rows.where(F.col("load") > done[0]).groupBy(F.col(key).alias("_key")).agg(F.max("load").alias("_newest"))
    current = rows.join(later, rows[key] == later["_key"], "left").where(F.col("_newest").isNull() | (F.col("load") == F.col("_newest")))
    return current.select(*schema.fieldNames())
