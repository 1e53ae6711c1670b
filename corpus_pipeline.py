"""From raw documents to packed training windows.

Each stage takes what the one before it kept and returns rows with the columns of the
documents table; the last returns pieces of tokenised documents and their places in
training windows.  Stages are written as Parquet in the shared folder, so a later stage
that fails or loses executors starts from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokestream.llm import exact_copies, near_copies, source_mix, toxic_spans, window_packing
from spokestream.llm.queries import tokenizer_file
from spokestream.llm.tables import stored
from spokestream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic span."""
    model = toxic_spans.train(docs, read_table(spark, sf_dir, "labels"))
    tagged = toxic_spans.tag(docs, model)
    return tagged.where(F.col("score") < toxic_spans.THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_copies.near_groups(docs)
    gone = stored(groups.where("id <> component").select(F.col("id").alias("gone")).distinct(), "near-copies")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics get their shares."""
    return source_mix.mix_probabilities(docs).where("drawn").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    return window_packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
