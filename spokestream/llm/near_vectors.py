"""Near-duplicate vectors by locality-sensitive hashing.

Each pass gives the vectors of a label a code of random bits (the side of random planes
that a vector lies on) and compares those with equal codes, a window; nothing is sorted.
How many bits a code has follows the number of vectors, and how many passes are made
follows the chance that a linked pair agrees on them, so that a pair is missed with a
probability of at most ``MISS`` at any size.  A window with more than ``TILE`` vectors,
as a dense group gives, is compared tile by tile, all of it.

A pair is counted in the first pass that brings it together.  Identical vectors are
compared as one.  Null and zero vectors, those with null or non-finite components, those
without a label or id, and vectors of different lengths have no links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestream.llm.components import components
from spokestream.llm.near_copies import lowest_reachable
from spokestream.llm.tables import stored

COSINE = 0.98
TILE = 128
MISS = 1e-7  # for a pair at the threshold itself
MAX_BITS = 30


def plan_passes(vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """Leading bits and passes for so many vectors of one label."""
    bits = min(MAX_BITS, max(0, math.ceil(math.log2(max(1, vectors) / TILE)) + 1))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if together == 1 else math.ceil(math.log(MISS) / math.log(1 - together))


def leading_bits(vectors: DataFrame, bits: int, passes: int) -> DataFrame:
    """``vectors`` (``id``, ``label``, ``times``, ``vector``) with ``codes``, one for each pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes: list = [None] * batch.num_rows
            rows = [np.array(v, np.float64) for v in batch.column(3).to_pylist()]
            sizes = np.array([len(v) for v in rows])
            for n in np.unique(sizes):
                if n not in planes:
                    planes[n] = np.random.default_rng([int(n), 3]).standard_normal((n, bits * passes))
                at = np.flatnonzero(sizes == n)
                side = (np.stack([rows[k] for k in at]) @ planes[n] > 0).reshape(len(at), passes, bits)
                for k, code in zip(at, (side @ (1 << np.arange(bits))).astype(np.int32)):
                    codes[k] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))],
                                             ["id", "label", "times", "vector", "codes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(run, f"{fields}, codes array<int>")


def compare_tiles(rows: DataFrame, cosine: float) -> DataFrame:
    """Links within windows: ``id``, ``links`` (other rows linked, found here first) and ``low`` (an id that
    it is connected with).  ``rows`` has ``pass``, ``pair`` (the key of two tiles), ``tile``, ``first`` and
    ``second`` (the tiles compared), ``id``, ``times``, ``vector`` and ``codes``."""
    def run(table: pa.Table) -> pa.Table:
        turn, first, second = (table[c][0].as_py() for c in ("pass", "first", "second"))
        ids, times, tile = (table[c].to_numpy() for c in ("id", "times", "tile"))
        x = np.array(table["vector"].to_pylist(), np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        if first != second:
            linked &= tile[:, None] != tile[None, :]
        codes = np.array(table["codes"].to_pylist(), np.int32)
        for k in range(turn):
            linked &= codes[:, None, k] != codes[None, :, k]
        near = linked.any(axis=1)
        low = lowest_reachable(linked)
        return pa.table({"id": pa.array(ids[near], pa.int64()), "links": pa.array((linked @ times)[near], pa.int64()),
                         "low": pa.array(ids[low[near]], pa.int64())})

    return rows.groupBy("pair").applyInArrow(run, "id long, links long, low long")


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """Each row's ``id``, ``links`` (other vectors linked directly) and ``component``, the smallest id that
    links lead to, itself included."""
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("vector"))
    fit = (F.col("id").isNotNull() & F.col("label").isNotNull() & v.isNotNull()
           & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
           & F.exists(v, lambda x: x != 0))
    keyed = rows.select("id", "label", "vector", F.when(F.coalesce(fit, F.lit(False)), F.struct(
        F.xxhash64("label", "vector").alias("x"), F.hash("vector", "label").alias("y"))).alias("same"))
    classes = stored(keyed.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("label").alias("label"), F.count(F.lit(1)).alias("times"),
        F.first("vector").alias("vector")), "vector-classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, passes = plan_passes(largest, cosine)
    coded = stored(leading_bits(classes.select("id", "label", "times", "vector"), bits, passes), "vector-codes")

    window = F.xxhash64("label", F.size("vector"), "pass", "code").alias("window")
    visits = coded.select("id", "label", "vector", F.posexplode("codes").alias("pass", "code")).select("id", "pass", window)
    sizes = visits.groupBy("window").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("id", "window"), tiles).cast("int")
    placed = visits.join(sizes, "window").select(
        "id", "pass", "window", tile.alias("tile"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    paired = placed.select("id", "pass", "tile", F.least("tile", "other").alias("first"),
                           F.greatest("tile", "other").alias("second"), "window").withColumn(
        "pair", F.xxhash64("window", "first", "second"))
    found = stored(compare_tiles(paired.join(coded.drop("label"), "id"), cosine), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = (classes.select("same", "id", "times").join(links, "id", "left").join(groups, "id", "left")
                .select("same", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links"),
                        F.coalesce("component", "id").alias("component")))
    return keyed.select("id", "same").join(of_class, "same", "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "id").alias("component"))


def vector_classes(vectors: DataFrame) -> DataFrame:
    """Every vector's number of links, group and whether it is the one that stays."""
    return vector_groups(vectors).select(
        F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
