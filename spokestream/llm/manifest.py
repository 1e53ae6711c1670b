"""A Merkle tree over a table of documents: one root stands for every row of it.

Each source has a tree of its own over its documents in order of their ids, and one more tree
joins the sources.  While a tree has several nodes, every three in a row (fewer at its end) become
the digest of their digests.

A tree's nodes are numbered, and blocks of 729 are handled at once: inside a block, node n of level
k lies on row n * 3^k, so lag and lead by 3^k and 2 * 3^k give a node's siblings, and the row of a
first child becomes the parent.  The blocks' tops are the next table's nodes, 729 times fewer.  So a
source of any size is dealt out by blocks, and each row is shuffled as often as there are such tables.

A null in any column is told apart from an empty text.  Documents that share an id are numbered in
the order of their digests; if one of them changes, another may be reported in its place.  An empty
table has no root and no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokestream.llm.tables import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
LEVELS = 6  # of one block
BLOCK = FAN ** LEVELS

_PATH = "array<struct<before:string,after:string>>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: each value as byte count, colon and text, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their place ``at`` in their ``tree`` and the ``size`` of that tree.

    One sort by range deals them out, however large a tree is; only the number of a tree's
    leaves in each part is then summed up."""
    row = F.monotonically_increasing_id()
    rows = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("row", row).withColumn("part", F.shiftright("row", 33)), "leaves")
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("here"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    so_far = F.sum("here").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", F.sum("here").over(tree).alias("size"),
                         (F.coalesce(so_far, F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with their ``block``, the ``path`` of siblings up to the block's top, and on the
    block's first row that ``top``."""
    nodes = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("top", F.col("digest"))
    rows = Window.partitionBy("tree", "block").orderBy("at")
    for level in range(LEVELS):
        width = FAN ** level
        near = {f"near{n}": (F.lead if n > 0 else F.lag)("top", abs(n) * width).over(rows)
                for n in range(1 - FAN, FAN) if n}
        slot = F.floor(F.col("at") / width) % FAN
        # the run's nodes before and after this one; null on rows that hold no node of this level
        before = F.concat_ws("", *(F.when(slot >= -n, F.col(f"near{n}")) for n in range(1 - FAN, 0)))
        after = F.concat_ws("", *(F.when(slot < FAN - n, F.col(f"near{n}")) for n in range(1, FAN)))
        holds = (F.col("size") > width) & (F.col("at") % width == 0)
        parent = holds & (slot == 0)
        nodes = (nodes.withColumns(near)
                 .withColumn(f"step{level}", F.when(holds, F.struct(before.alias("before"), after.alias("after"))))
                 .withColumn("top", F.when(parent, _digest("top", after)).otherwise(F.col("top")))
                 .drop(*near))
    # a row's ancestor of a level lies on the last row, up to its own, that holds a node of that level
    up = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [f"step{level}" for level in range(LEVELS)]
    nodes = nodes.withColumns({s: F.last(s, ignorenulls=True).over(up) for s in steps})
    return nodes.withColumn("path", F.array_compact(F.array(*steps)).cast(_PATH)).drop(*steps)


@dataclass
class Trees:
    """Nodes of many trees by tier: leaves, then the tops of blocks, up to one node a tree."""

    tiers: list[DataFrame]

    @classmethod
    def grown(cls, leaves: DataFrame, order: list[str]) -> Trees:
        """Trees over leaves (``tree``, ``digest``), in the given order."""
        tiers = [stored(_numbered(leaves, order), "tier")]
        largest = tiers[0].agg(F.max("size")).first()[0] or 0
        while largest > 1:
            tops = _blocks(tiers[-1]).where(F.col("at") % BLOCK == 0).select(
                "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"),
                F.col("top").alias("digest"))
            tiers.append(stored(tops, "tier"))
            largest = -(-largest // BLOCK)
        return cls(tiers)

    def tops(self) -> DataFrame:
        """Each tree's top digest."""
        return self.tiers[-1].select("tree", "digest")

    def paths(self, above: DataFrame, leaves: DataFrame | None = None) -> DataFrame:
        """Leaves with the path to their tree's top, then on by the tree's path in ``above``, and
        with its further columns.  ``leaves`` may hold the first tier with columns of its own."""
        for nodes in [*self.tiers[:0:-1], leaves or self.tiers[0]]:
            above = above.withColumnsRenamed({"at": "block", "path": "on"}).drop("size", "digest")
            above = (_blocks(nodes).drop("top").join(above, ["tree", "block"])
                     .withColumn("path", F.concat("path", "on")).drop("block", "on"))
        return above


def _leaves(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Digest of each document, its source's tree and its number among rows of its id."""
    doc_id, source = F.col(columns[0]), F.col(columns[1]).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), source), F.lit("-"))  # a null source comes before all others
    leaves = docs.select(doc_id.alias("doc_id"), tree.alias("tree"),
                         leaf_digest(*(F.col(c) for c in columns)).alias("digest"))
    return leaves.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("tree", "digest")))


class Manifest:
    """The trees of a table of documents, stored in the shared folder.

    ``columns`` are digested in their order; the first is the id and the second the source."""

    def __init__(self, docs: DataFrame, columns: tuple[str, ...] = COLUMNS):
        self.columns = columns
        self.documents = Trees.grown(_leaves(docs, columns), ["doc_id", "nth"])
        sources = self.documents.tops().select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
        self.sources = Trees.grown(sources, ["source"])

    def check(self, docs: DataFrame) -> DataFrame:
        """Hold a later copy of the documents against the manifest.

        Returns for each document of the manifest its id, ``leaf``, ``subroot`` of its source, ``root``,
        ``proof_sha256`` (digest of the siblings on its way up), ``folded_root`` (the root that follows
        from the copy's row and those siblings, null if the copy lacks the row) and ``verified``
        (that root is the manifest's)."""
        root = self.sources.tops().select("tree", F.lit(0).alias("at"), F.col("digest").alias("root"),
                                          F.expr(f"from_json('[]', '{_PATH}')").alias("path"))
        sources = self.sources.paths(root).select(
            F.col("source").alias("tree"), F.lit(0).alias("at"), F.col("digest").alias("subroot"), "root", "path")
        leaves, copy = self.documents.tiers[0], _leaves(docs, self.columns).select(
            F.col("doc_id").alias("id"), F.col("nth").alias("n"), F.col("digest").alias("received"))
        leaves = leaves.join(copy, leaves.doc_id.eqNullSafe(copy.id) & (leaves.nth == copy.n), "left").drop("id", "n")
        folded = F.aggregate("path", F.col("received"), lambda below, x: F.sha2(F.concat(x.before, below, x.after), 256))
        siblings = F.array_join(F.transform("path", lambda x: F.concat(x.before, x.after)), "")
        found = self.documents.paths(sources, leaves).select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
            folded.alias("folded_root"))
        return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
