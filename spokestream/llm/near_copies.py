"""Near-duplicate texts by a chosen-path similarity join.

A text is the set of its five-word shingles; two texts are linked when at least 75 %
of their joint shingles are common.  Each of many independent trees branches the
documents three times by a minwise token, which one being chosen by the path so far,
so that similar texts reach the same node.  Nodes are then compared exhaustively on
whole sets.

Only connected groups are asked for, which keeps large groups of copies cheap:

* texts with equal sets are one class and never compared;
* a first batch of trees finds most groups; later, nodes that lie within one group are
  skipped;
* a node with more than ``NODE`` members is compared in blocks, joined by members that are in
  all of them; whoever is still outside the node's main group afterwards is compared
  with everyone in it, block by block, so nothing is cut off.

Null and empty texts have no shingles and are linked with nothing, a text of fewer
than five words is one shingle.  Rows with one id count as one document; a null id
stays alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestream.llm.components import components
from spokestream.llm.tables import stored, utf8

SHINGLE = 5
PERCENT = 75
TOKENS, TREES, FIRST_TREES, DEPTH = 32, 24, 4, 3
NODE = 128     # members of a node, or of a block, that are compared with each other
OUTSIDE = 256  # members outside a large node's main group that meet as many others at a time
SHARED = 16    # members of a large node that are in each of its blocks
CACHED_WORDS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(20).integers(1, 2 ** 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_sets(texts: list[bytes], hashes: WordHashes) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles."""
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    out = []
    for text in texts:
        words = text.lower().split()
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        size = min(len(h), SHINGLE)
        s = np.zeros(len(h) - size + 1 if size else 0, np.uint64)
        for k in range(size):
            s = _mixed(s * _MIX + h[k:len(h) - size + 1 + k] + np.uint64(k + 1))
        out.append(np.unique(s))
    return out


def tree_paths(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, the node that it reaches in each tree."""
    every, at = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    tokens = np.stack([np.minimum.reduceat(every * f, at) for f in _FACTORS], axis=1)
    rows, column = np.arange(len(sets))[:, None], np.arange(TREES)[None, :] * TOKENS // TREES
    path = np.broadcast_to(_mixed(np.arange(1, TREES + 1, dtype=np.uint64) * _MIX), (len(sets), TREES))
    for _ in range(DEPTH):
        path = _mixed(path * _MIX + tokens[rows, column % TOKENS])
        # the path chooses how far along the next token is; no token comes up twice
        column = column + 1 + (path % np.uint64(TOKENS // DEPTH - 2)).astype(np.int64)
    return path.view(np.int64)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` (equal for equal sets, null for empty ones) and ``paths``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                sets = shingle_sets(batch.column(1).to_pylist(), hashes)
                full = [s for s in sets if len(s)]
                paths = iter(tree_paths(full).tolist() if full else [])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(paths) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "digest", "paths"])

    return docs.select(F.col(id_col).cast("long").alias("id"), utf8(F.col(text_col)).alias("text")).mapInArrow(
        run, "id long, n_shingles long, digest binary, paths array<long>")


def whole_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Shingle sets (32 bits a shingle) of the documents whose id is in ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                sets = shingle_sets(part.column(1).to_pylist(), hashes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets],
                                              pa.binary())], ["id", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), utf8(F.col(text_col)).alias("text"))
    return texts.join(ids, "id", "left_semi").mapInArrow(run, "id long, shingles binary")


def common(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(every, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, found = owner[shared], np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [low, low + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        found += has @ has.T
    return found


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it can reach."""
    label = np.arange(len(linked))
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1, initial=len(label)))
        low = np.minimum(low, low[low])
        if (low == label).all():
            return label
        label = low


def compare_blocks(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect, within each block, what is connected by links there.

    ``blocks`` has ``members``, arrays of ids."""
    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        found = [np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()]
        size = np.array([len(s) for s in found])
        both = common(found)
        low = lowest_reachable(100 * both >= PERCENT * (size[:, None] + size[None, :] - both))
        near = low != np.arange(len(low))
        return pa.table({"a": pa.array(ids[near], pa.int64()), "b": pa.array(ids[low[near]], pa.int64())})

    rows = blocks.dropDuplicates(["members"]).select(
        F.xxhash64("members").alias("block"), F.explode("members").alias("id"))
    return rows.join(sets, "id").groupBy("block").applyInArrow(run, "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id``, ``n_shingles`` and ``component``, the smallest id that links lead to."""
    sketches = stored(sketch(docs, id_col, text_col), "text-sketches")
    classes = stored(sketches.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("paths").alias("paths")), "text-classes")
    visits = classes.select("id", F.posexplode("paths").alias("tree", "node"))
    sizes = visits.groupBy("node").count().where("count > 1")
    nodes = stored(visits.join(sizes, "node"), "text-nodes")
    sets = stored(whole_sets(docs, nodes.select("id").distinct(), id_col, text_col).dropDuplicates(["id"]), "text-sets")

    def members(rows: DataFrame, *key: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.array_sort(F.collect_set("id")).alias("members")).where(
            F.size("members") > 1).select("members")

    # first trees: every node, large ones in blocks
    count = F.ceil(F.col("count") / NODE).cast("int")
    chance = F.xxhash64("id", "node")
    own = F.array(F.pmod(chance, count).cast("int"))
    everywhere = (F.col("count") > NODE) & (F.pmod(F.xxhash64(chance), F.col("count")) < SHARED)
    dealt = nodes.where(F.col("tree") < FIRST_TREES).select("node", "id", F.explode(
        F.when(everywhere, F.sequence(F.lit(0), count - 1)).otherwise(own)).alias("block"))
    links = stored(compare_blocks(members(dealt, "node", "block"), sets), "text-links")

    # the other trees: nodes that span several groups
    groups = stored(components(links), "text-groups")
    placed = nodes.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    spread = placed.groupBy("node").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_nodes = stored(placed.join(spread.select("node"), "node").select("node", "id", "tree", "count", "group"),
                        "text-open-nodes")
    small = members(open_nodes.where((F.col("count") <= NODE) & (F.col("tree") >= FIRST_TREES)), "node")
    more = compare_blocks(small.unionByName(_outsiders(open_nodes.where(F.col("count") > NODE))), sets)
    final = stored(components(links.unionByName(stored(more, "text-links"))), "text-groups")

    found = classes.select("digest", F.col("id").alias("first")).join(
        final.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return sketches.select("id", "n_shingles", "digest").join(found, "digest", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def _outsiders(large: DataFrame) -> DataFrame:
    """Blocks in which everyone outside a large node's main group meets everyone in the node.

    Nodes of several trees with the same main group are taken together."""
    parts = large.groupBy("node", "group").count()
    main = parts.groupBy("node").agg(F.max(F.struct("count", -F.col("group"))).alias("most")).select(
        "node", (-F.col("most")["col2"]).alias("main"))
    rows = (large.join(main, "node").groupBy("main", "id").agg(F.max(F.col("group") != F.col("main")).alias("outside")))
    sizes = rows.groupBy("main").agg(F.count(F.lit(1)).alias("all"), F.sum(F.col("outside").cast("int")).alias("out"))
    sized = rows.join(sizes.where("out > 0"), "main")

    def part(n: str, name: str):
        return F.pmod(F.xxhash64("id", F.lit(name)), F.ceil(F.col(n) / OUTSIDE)).cast("int")

    def every(n: str):
        return F.sequence(F.lit(0), F.ceil(F.col(n) / OUTSIDE).cast("int") - 1)

    asked = sized.where("outside").select("main", "id", part("out", "out").alias("row"), F.explode(every("all")).alias("column"))
    seen = sized.select("main", "id", F.explode(every("out")).alias("row"), part("all", "all").alias("column"))
    return asked.unionByName(seen).groupBy("main", "row", "column").agg(
        F.array_sort(F.collect_set("id")).alias("members")).where(F.size("members") > 1).select("members")


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """Every document's number of shingles, group and whether it is the one that stays."""
    found = near_groups(docs)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
