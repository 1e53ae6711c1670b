"""Intermediate tables in the shared folder, and rows as Python sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestream.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a narrow table once to the shared scratch folder and read it back.

    Its lineage is cut, a lost executor costs nothing that was written, and Spark
    knows its size, so that it chooses joins by the session's own threshold."""
    path = f"{scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: Column) -> Column:
    """A text's bytes; null is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")
