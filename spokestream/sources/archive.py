"""Compaction of the raw archive, which streaming leaves in many small files.

A topic's compacted archive is a new version beside the streamed one (see ``sources.versioned``).
It counts only once it holds as many rows of each date as before; nothing else is deleted.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestream.sources import versioned

log = logging.getLogger(__name__)

SCHEMA = "raw_payload string, date string"
FILE_BYTES = 128 * 2 ** 20


def current_folder(spark: SparkSession, archive_root: str, compacted_root: str, topic: str) -> str:
    """A topic's newest compacted folder, or its streamed one before the first compaction."""
    return versioned.latest_path(spark, f"{compacted_root}/{topic}") or f"{archive_root}/{topic}"


def _rows_by_date(folder: DataFrame) -> dict[str, int]:
    return {r["date"]: r["count"] for r in folder.groupBy("date").count().collect()}


def _grouped_files(folder: DataFrame) -> DataFrame | None:
    """The rows of a topic, each date's files read by one task for every ``FILE_BYTES``.

    Files are joined where they are read, so no message is shuffled."""
    files = folder.select("date", "_metadata.file_path", "_metadata.file_size").distinct()
    out = None
    for row in files.groupBy("date").agg(F.sum("file_size").alias("size")).orderBy("date").collect():
        day = folder.where(F.col("date").eqNullSafe(row["date"])).coalesce(-(-row["size"] // FILE_BYTES))
        out = day if out is None else out.unionByName(day)
    return out


def compact_topic(spark: SparkSession, folder: str, root: str) -> bool:
    """Rewrite a topic's folder as the next version below ``root``.  If the rows of any date
    don't add up, the new files are dropped and the old folder stays current."""
    before = spark.read.schema(SCHEMA).parquet(folder)
    rows = _grouped_files(before)
    if rows is None:
        return False
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    rows.write.partitionBy("date").parquet(staged)
    if _rows_by_date(spark.read.schema(SCHEMA).parquet(staged)) != _rows_by_date(before):
        log.error("%s keeps its files: the compacted rows don't add up", folder)
        versioned.drop_staged(spark, staged)
        return False
    versioned.publish_staged(spark, staged, root)
    return True


def compact_archive(spark: SparkSession, archive_root: str, compacted_root: str, topics) -> DataFrame:
    """Compact every topic and report on what readers get from now on.

    Returns ``topic``, ``messages``, ``tombstones`` (null payloads), ``distinct_payloads``, and the
    number of data files before and after."""
    found, files = None, []
    for topic in sorted(topics):
        old = current_folder(spark, archive_root, compacted_root, topic)
        before = len(spark.read.schema(SCHEMA).parquet(old).inputFiles())
        compact_topic(spark, old, f"{compacted_root}/{topic}")
        rows = spark.read.schema(SCHEMA).parquet(current_folder(spark, archive_root, compacted_root, topic))
        files.append((topic, before, len(rows.inputFiles())))
        rows = rows.select(F.lit(topic).alias("topic"), "raw_payload")
        found = rows if found is None else found.unionByName(rows)
    counts = spark.createDataFrame(files, "topic string, files_before long, files_after long")
    if found is None:
        found = spark.createDataFrame([], "topic string, raw_payload string")
    return found.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("raw_payload").isNull()).alias("tombstones"),
        F.count_distinct("raw_payload").alias("distinct_payloads")).join(F.broadcast(counts), "topic")
