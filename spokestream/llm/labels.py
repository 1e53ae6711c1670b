"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: a checksum of its id's text, which no order changes."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def training_labels(labels: DataFrame, label_col: str, folds: int, held_out: int, most: int) -> DataFrame:
    """At most ``most`` labelled ids (``doc_id``, ``label`` 0 or 1) outside the held-out fold, taken
    in hash order.  A null label is no label; of an id's several labels the highest counts."""
    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull()
                         & (fold(F.col("doc_id"), folds) != held_out))
    one = known.groupBy("doc_id").agg(F.max(F.col(label_col).cast("int")).alias("label"))
    return one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
