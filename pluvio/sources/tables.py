"""Tables that jobs keep up to date in place: only partitions whose rows changed are written."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pluvio.session import work_dir


def table_home(spark: SparkSession, name: str, base_dir: str) -> str:
    """Where a job keeps its table for one input folder when it is given no other place; the same on every run."""
    return os.path.join(work_dir(spark), "pluvio-tables", f"{name}-{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}")


def _digests(df: DataFrame, part: str, key: str) -> DataFrame:
    """(part, n, digest) of the rows in each partition, whatever their order."""
    values = [F.col(c) for c in sorted(df.columns) if c != part]
    return df.where(F.col(key).isNotNull()).groupBy(part).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*values).cast("decimal(20,0)")).alias("digest"))


def stored(spark: SparkSession, path: str, like: DataFrame, part: str, key: str) -> DataFrame:
    """The rows of a table written by ``upsert``, without the partition column."""
    return spark.read.schema(like.schema).parquet(path).where(F.col(key).isNotNull()).drop(part)


def read_if_there(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert(spark: SparkSession, build: Callable[[list[str] | None], DataFrame], path: str, part: str, key: str) -> DataFrame:
    """Bring the table at ``path`` in line with ``build(None)`` and return its rows.

    ``build`` gives the wanted rows, of all partitions or of those in a list, with the string
    column ``part`` and a ``key`` that is never null.  Partitions with the same rows as
    before keep their files; if all are the same, nothing is written.  A partition without rows any more
    keeps one row of nulls, which readers leave out.
    """
    wanted = build(None)
    now = _digests(wanted, part, key)
    there = read_if_there(spark, path, wanted.schema)
    if there is None:
        wanted.write.partitionBy(part).parquet(path)
        return stored(spark, path, wanted, part, key)
    before = _digests(there, part, key)
    same = now.alias("now").join(before.alias("before"), part, "full").select(
        part, F.col("now.n").isNull().alias("gone"), (F.col("now.n").eqNullSafe(F.col("before.n")) & F.col("now.digest").eqNullSafe(F.col("before.digest"))).alias("same"))
    changed = same.where("not same").collect()  # one row per partition
    if changed:
        empty = spark.createDataFrame([(row[part],) for row in changed if row["gone"]], f"{part} string")
        build([row[part] for row in changed]).unionByName(empty, allowMissingColumns=True).write.partitionBy(part).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(path)
    return stored(spark, path, wanted, part, key)
