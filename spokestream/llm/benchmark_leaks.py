"""Benchmark texts inside a corpus, found with suffix arrays.

Every task sorts the word suffixes of its documents, a shard of some megabytes at a time, and
searches every suffix of the benchmark in that order.  Suffixes that begin with the same words
stand in one run, so two binary searches give all places of a window of words, and a third gives
the longest verbatim match.  A document lies whole in one shard, so nothing is shuffled.

The benchmark is written once to the shared folder in blocks of bounded size; tasks map one block
at a time, so it may be larger than memory.

A null or empty text has no words and no matches.  Repeated rows are judged one by one.  Items
without words match nothing; an item without an id marks words but is in no list of items.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokestream.llm.shelf import Shelf
from spokestream.llm.tables import utf8
from spokestream.session import scratch_dir

WINDOW = 10               # words in a row that count as a leak
SHARD_BYTES = 12_000_000  # text under one suffix array, some 100 MB with its arrays
BLOCK_BYTES = 8_000_000   # benchmark text that is searched at once

# words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_OVERLAP = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
_MATCH = "item_id string, item_word long, doc_word long, n_words long"


def split_words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8."""
    return text.translate(_WORD_BYTES).split()


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions of all suffixes that begin with a word, in order.

    ``words`` are numbers above 0; a 0 ends a suffix, and the last number must be 0.  The first
    step orders suffixes by as many words as one integer holds, each further step by twice as
    many as the last one, and only those that are still tied."""
    ends = np.flatnonzero(words == 0)
    many, words = max(2, int(words.max()) + 1), words.astype(np.int64)
    packed, step = words, 1
    while many ** (step + 1) < 2 ** 63:
        packed = np.where(words, words * many ** step + np.append(packed[1:], 0), 0)
        step += 1
    order = np.flatnonzero(words)
    order = order[np.argsort(packed[order])]
    key, tied = packed[order], np.arange(len(order))
    left = np.repeat(ends, np.diff(ends, prepend=-1))[order] - order
    rank = np.zeros(len(words), np.int64)
    while len(tied):
        # a group's rank is the place of its first suffix, counted from 1
        first = np.append(True, key[1:] != key[:-1])
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(tied)))
        rank[order[tied]] = np.repeat(tied[starts] + 1, sizes)
        tied = tied[np.repeat(sizes > 1, sizes) & (left[tied] >= step)]
        at = order[tied]
        key = rank[at] * (len(words) + 1) + rank[at + step]
        by = np.argsort(key)
        key, order[tied], left[tied] = key[by], at[by], left[tied][by]
        step *= 2
    return order


class Block:
    """A part of the benchmark: numbered words of all its items, each item ended by a 0."""

    def __init__(self, ids: list[str | None], texts: list[bytes], window: int):
        self.ids = ids
        self.number = {w: n for n, w in enumerate(sorted(set().union(*map(split_words, texts))), 1)}
        self.words, starts = self.numbered(texts)
        sizes = np.diff(starts, append=len(self.words)) - 1
        windows = np.where(sizes, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), windows)
        self.start = starts[self.item] + np.arange(len(self.item)) - (np.cumsum(windows) - windows)[self.item]
        self.depth = np.minimum(sizes, window)[self.item]
        self.left = (starts + sizes)[self.item] - self.start
        self.item_word = self.start - starts[self.item]

    def numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Texts' words as numbers, 0 for words that are in no item and after each text; and where
        each text starts."""
        parts, none = [], np.zeros(1, np.int32)
        for text in texts:
            words = split_words(text)
            parts += np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words)), none
        return np.concatenate(parts), np.cumsum([0] + [len(p) + 1 for p in parts[::2]])[:-1]


def _compare(a: np.ndarray, at_a: np.ndarray, b: np.ndarray, at_b: np.ndarray, depth: np.ndarray) -> tuple:
    """Sign of a's suffixes against b's over ``depth`` words, and the number of equal first words."""
    sign, equal = np.zeros(len(at_a), np.int8), depth.copy()
    live, k = np.arange(len(at_a)), 0
    while len(live := live[depth[live] > k]):
        x, y = a[at_a[live] + k], b[at_b[live] + k]
        apart = live[x != y]
        sign[apart], equal[apart] = np.where(x < y, -1, 1)[x != y], k
        live, k = live[x == y], k + 1
    return sign, equal


def _place(block: Block, which: np.ndarray, depth: np.ndarray, words: np.ndarray, order: np.ndarray,
           low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """Binary search between ``low`` and ``high``: the first suffix that is not below the
    searched one over ``depth`` words; with ``after``, the first above it."""
    low, high = low.copy(), high.copy()
    while len(live := np.flatnonzero(low < high)):
        middle = (low[live] + high[live]) // 2
        sign, _ = _compare(block.words, block.start[which[live]], words, order[middle], depth[live])
        up = sign >= 0 if after else sign > 0
        low[live[up]], high[live[~up]] = middle[up] + 1, middle[~up]
    return low


class Found:
    """Where the windows of a block occur in a shard of documents."""

    def __init__(self, block: Block, texts: list[bytes]):
        self.block = block
        self.words, self.doc_starts = block.numbered(texts)
        self.order = suffix_array(self.words)
        all_windows, none = np.arange(len(block.start)), np.zeros(len(block.start), np.int64)
        search = partial(_place, block, all_windows, block.depth, self.words, self.order)
        low = search(none, none + len(self.order), after=False)
        high = search(low, none + len(self.order), after=True)
        self.which = np.flatnonzero(low < high)
        self.low, self.high = low[self.which], high[self.which]

    def documents(self) -> tuple[np.ndarray, Iterator[tuple[int, tuple[int, ...]]]]:
        """A mark for each word in a window, and for each document with any the windows' runs."""
        # equal windows of several items share one run, which is walked once
        _, one = np.unique(np.stack([self.low, self.high]), axis=1, return_index=True)
        size = self.high[one] - self.low[one]
        run = np.repeat(one, size)
        at = self.order[np.arange(size.sum()) + np.repeat(self.low[one] - np.cumsum(size) + size, size)]
        edges = np.bincount(at, minlength=len(self.words) + 1)
        edges -= np.bincount(at + self.block.depth[self.which[run]], minlength=len(self.words) + 1)
        doc = np.searchsorted(self.doc_starts, at, side="right") - 1
        pairs = np.unique(doc * np.int64(len(self.which) + 1) + run)
        doc, run = np.divmod(pairs, len(self.which) + 1)
        cuts = np.flatnonzero(np.diff(doc)) + 1
        runs = ((int(d[0]), tuple(r.tolist())) for d, r in zip(np.split(doc, cuts), np.split(run, cuts)) if len(d))
        return np.cumsum(edges[:-1]) > 0, runs

    def items(self) -> dict[int, list[str]]:
        """The ids of all items that share a run, by the number of the window that stands for it."""
        together: dict[tuple[int, int], set] = {}
        for low, high, item in zip(self.low.tolist(), self.high.tolist(), self.block.item[self.which].tolist()):
            together.setdefault((low, high), set()).add(self.block.ids[item])
        return {n: together[x] for n, x in enumerate(zip(self.low.tolist(), self.high.tolist()))}

    def longest(self) -> Iterator[tuple[str | None, int, int, int, int]]:
        """Each item's longest match here: its id and word, document, the document's word, length."""
        if not len(self.which):
            return
        left = self.block.left[self.which]
        place = _place(self.block, self.which, left, self.words, self.order, self.low, self.high, after=False)
        start, best, where = self.block.start[self.which], np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        for near in (place - 1, place):  # the longest match stands next to the suffix's own place
            at = self.order[np.clip(near, self.low, self.high - 1)]
            equal = _compare(self.block.words, start, self.words, at, left)[1]
            where, best = np.where(equal > best, at, where), np.maximum(equal, best)
        item = self.block.item[self.which]
        by = np.lexsort((start, -best, item))
        for n in by[np.append(True, np.diff(item[by]) > 0)]:
            doc = int(np.searchsorted(self.doc_starts, where[n], side="right")) - 1
            yield (self.block.ids[item[n]], int(self.block.item_word[self.which[n]]), doc,
                   int(where[n] - self.doc_starts[doc]), int(best[n]))


class Benchmark:
    """Benchmark items in the shared folder, in blocks."""

    def __init__(self, items: DataFrame, id_col: str, text_col: str, window: int):
        self.shelf, self.window, self.held = Shelf(scratch_dir(items.sparkSession, "benchmark")), window, (None, None)
        items = items.select(F.col(id_col).cast("string").alias("id"), utf8(items[text_col]).alias("text"))
        size = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
        shelf = self.shelf

        def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema, out = pa.schema([("id", pa.string()), ("text", pa.binary())]), pa.BufferOutputStream()
            with pa.ipc.new_stream(out, schema) as rows:
                for batch in batches:
                    rows.write_batch(pa.RecordBatch.from_arrays(batch.columns, schema=schema))
            name = f"items-{TaskContext.get().partitionId()}"
            shelf.put(name, np.frombuffer(out.getvalue(), np.uint8))
            yield pa.record_batch([[name]], ["name"])

        blocks = items.repartition(size // BLOCK_BYTES + 1).mapInArrow(put, "name string")
        self.names = sorted(r.name for r in blocks.collect())

    def blocks(self) -> Iterator[Block]:
        """The blocks, one in memory at a time; an empty one if there are no items."""
        if not self.names:
            yield Block([None], [b""], self.window)
        for name in self.names:
            if self.held[0] != name:
                rows = pa.ipc.open_stream(pa.py_buffer(self.shelf.get(name, np.uint8))).read_all()
                self.held = name, Block(rows["id"].to_pylist(), rows["text"].to_pylist(), self.window)
            yield self.held[1]


def _shards(batch: pa.RecordBatch, text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with their texts; a text longer than a shard has one of its own."""
    column = batch.column(batch.schema.get_field_index(text))
    size = np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(batch):
        most = (size[low - 1] if low else 0) + SHARD_BYTES
        high = max(low + 1, int(np.searchsorted(size, most, side="right")))
        part = batch.slice(low, high - low)
        yield part, column.slice(low, high - low).to_pylist()
        low = high


def _overlap(benchmark: Benchmark, texts: list[bytes]) -> tuple[list, list, list, list]:
    """For each document its words, those inside windows, and number and digest of the items
    that the windows are from."""
    hit, items = False, [set() for _ in texts]
    for block in benchmark.blocks():
        found = Found(block, texts)
        marks, runs = found.documents()
        hit, ids = hit | marks, found.items()
        for doc, run in runs:
            items[doc].update(*(ids[r] for r in run))
    n_hit = np.add.reduceat(hit, found.doc_starts, dtype=np.int64)
    n_words = np.diff(found.doc_starts, append=len(hit)) - 1
    listed = [sorted(x - {None}) for x in items]
    digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in listed]
    return n_words.tolist(), n_hit.tolist(), [len(x) for x in listed], digests


def document_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """How much of each document stands in a benchmark.

    A word is hit if it lies in ``window`` words in a row that an item holds too; an item of
    fewer words must occur whole.  Returns the id, ``n_words``, ``n_hit``, ``n_items`` (items with
    a window in the document), ``items_sha256`` (of their ids, sorted as text and joined by
    commas) and ``contaminated`` (a word is hit)."""
    known = Benchmark(benchmark, item_col, item_text_col, window)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]
                          + T._parse_datatype_string(_OVERLAP).fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _shards(batch, "text"):
                n_words, n_hit, n_items, digests = _overlap(known, texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, pa.int64()) for x in (n_words, n_hit, n_items)),
                     pa.array(digests, pa.string()),
                     pa.array([n > 0 for n in n_hit], pa.bool_())], schema.names)

    return docs.select(id_col, utf8(docs[text_col]).alias("text")).mapInArrow(search, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of a benchmark item, with all their columns."""
    known, columns = Benchmark(benchmark, item_col, item_text_col, window), docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _shards(batch, "_bytes"):
                rows = part.filter(pa.array([n == 0 for n in _overlap(known, texts)[1]]))
                yield rows.select(columns)

    return docs.withColumn("_bytes", utf8(docs[text_col])).mapInArrow(clean, docs.schema)


def longest_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The longest verbatim match of each benchmark item that has a window in the corpus.

    Returns ``item_id`` as text, ``item_word`` and ``doc_word`` (where the match begins, in words
    from 0), the document's id and ``n_words``.  Of equally long matches the first by document,
    then by place, is given."""
    known = Benchmark(benchmark, item_col, item_text_col, window)
    key = T.StructField(id_col, docs.schema[id_col].dataType)
    schema = T.StructType([key] + T._parse_datatype_string(_MATCH).fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _shards(batch, "text"):
                rows = [x for block in known.blocks() for x in Found(block, texts).longest()]
                item, item_word, doc, doc_word, size = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc, pa.int64())), pa.array(item, pa.string()),
                     *(pa.array(x, pa.int64()) for x in (item_word, doc_word, size))], schema.names)

    found = docs.select(id_col, utf8(docs[text_col]).alias("text")).mapInArrow(search, schema)
    first = F.min(F.struct((-F.col("n_words")).alias("less"), id_col, "doc_word", "item_word")).alias("m")
    return (found.groupBy("item_id").agg(first)
            .select("item_id", "m.item_word", f"m.{id_col}", "m.doc_word", (-F.col("m.less")).alias("n_words")))
