"""Reading and writing reading tables as files.

CSV files with a header are read with a declared schema (no type inference
pass over the data); JSON records keep missing values as explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pluvio.schema import READING_COLUMNS
from pluvio.sources.observations import SCORE_INPUTS_SCHEMA

# The six reading columns of a CSV upload, in file order.
READING_CSV_SCHEMA = StructType([SCORE_INPUTS_SCHEMA[c] for c in READING_COLUMNS])


class EmptyInput(ValueError):
    """Raised when an input file or folder holds no rows."""


def read_csv(spark: SparkSession, path: str, schema: StructType = READING_CSV_SCHEMA,
             require_rows: bool = True) -> DataFrame:
    """Read UTF-8 CSV files with a header using a declared schema.

    A missing path raises Spark's path error; with ``require_rows`` an input
    without data rows raises :class:`EmptyInput` (this costs a one-row probe).
    """
    df = (spark.read.option("header", "true").option("encoding", "UTF-8").option("mode", "PERMISSIVE")
          .schema(schema).csv(path))
    if require_rows and not df.take(1):
        raise EmptyInput(f"no rows in {path}")
    return df


def json_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per row (column ``json``), missing values written as null."""
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}).alias("json"))


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping null fields, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", "true").csv(path)
