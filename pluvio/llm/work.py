"""Tables that a job writes once to the shared work folder and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pluvio.session import output_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage: later steps, and tasks repeated after an executor is
    lost, read the files instead of computing ``df`` again.
    """
    path = output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
