"""Log-probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Words are counted first and numbered in the order of their hashes; then pairs of
neighbours are counted.  Tasks sum what they see before the shuffle and send sorted keys as
compressed differences.  The counts are stored as sorted arrays, dealt out by hash, in
the shared folder (see :mod:`spokestream.llm.shelf`), and scoring tasks map them into
memory and look up the sorted keys of a batch of texts at a time.

A text is lower-cased (A-Z) and split at white space; an end token follows its words.
Null and empty texts consist of the end token.  Without any training text all words have
the same probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokestream.llm.labels import fold
from spokestream.llm.shelf import Shelf
from spokestream.llm.tables import stored, utf8
from spokestream.session import scratch_dir

FOLDS, HELD_OUT = 10, 0
PART_BYTES = 2 ** 25   # text to each part of the sorted arrays
BATCH = 1000           # texts that are numbered and looked up together
HELD_PAIRS = 3_000_000  # tokens whose pairs a task sums before it sends them

_COUNTS = "part int, keys binary, counts binary"


def packed(keys: np.ndarray, *columns: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted keys as compressed differences, byte by byte, and their columns of counts."""
    def small(a: np.ndarray) -> bytes:
        return zstandard.ZstdCompressor(level=1).compress(a.view(np.uint8).reshape(len(a), -1).T.tobytes())

    return (small(np.diff(keys, prepend=np.uint64(0))),
            small(np.ascontiguousarray(np.stack(columns, axis=1).astype(np.uint32))))


def unpacked(keys: bytes, counts: bytes, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    def wide(data: bytes, width: int) -> np.ndarray:
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, -1).T.copy()

    return (np.cumsum(wide(keys, 8).view(np.uint64).ravel(), dtype=np.uint64),
            wide(counts, 4 * columns).view(np.uint32).reshape(-1, columns))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their rows of counts."""
    if not len(keys):
        return keys, counts.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(counts[order].astype(np.int64), at, axis=0)


def merged(table: pa.Table, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    parts = [unpacked(k, c, columns) for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist())]
    return summed(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))


class Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))


def word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the vocabulary that a hash is in; parts are in the order of hashes."""
    return ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)


def pair_part(pairs: np.ndarray, parts: int) -> np.ndarray:
    mixed = (pairs ^ (pairs >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)


def by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each part that has any, in their order."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(ends)):
        yield int(p), order[ends[p]:ends[p + 1]]


def _sent(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    part, keys, counts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
        ["part", "keys", "counts"])


class Vocabulary:
    """Words of the training texts: ``size`` of them, numbered from 0; then the end, then the start."""

    def __init__(self, shelf: Shelf, sizes: list[int]):
        self.shelf, self.parts, self.size = shelf, len(sizes), sum(sizes)
        self.offsets = np.cumsum([0, *sizes])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for a word that isn't in it."""
        out = np.full(len(hashes), -1, np.int64)
        for p, rows in by_part(word_part(hashes, self.parts), self.parts):
            known = self.shelf.get(f"words-{p}", np.uint64)
            if len(known):
                at = np.minimum(np.searchsorted(known, hashes[rows]), len(known) - 1)
                out[rows] = np.where(known[at] == hashes[rows], at + self.offsets[p], -1)
        return out

    def numbered(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, each between a start and an end, and the texts' sizes with both."""
        numbers = Numbers()
        local = [np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in (t.lower().split() for t in texts)]
        ids = np.concatenate([self.ids(numbers.hashes()), [self.size, self.size + 1]])
        end, start = [len(numbers)], [len(numbers) + 1]
        return (ids[np.concatenate([x for w in local for x in (start, w, end)])],
                np.array([len(w) + 2 for w in local]))


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return np.array([0.0] + [min(float(k), max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) if n[k - 1] else 0.5 * k
                             for k in (1, 2, 3)])


def _how_many(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def train(texts: DataFrame, shelf: Shelf) -> dict:
    """Count words and pairs of ``text`` (bytes), store them on the shelf and return the model's totals."""
    size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    parts = max(1, math.ceil((size[1] or 0) / PART_BYTES))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = Numbers(), np.zeros(0, np.int64)

        def send() -> pa.RecordBatch:
            keys, sums = summed(numbers.hashes(), counts[:, None])
            return _sent([(p, *packed(keys[r], sums[r, 0])) for p, r in by_part(word_part(keys, parts), parts)])

        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                words = [t.lower().split() for t in batch.column(0)[low:low + BATCH].to_pylist()]
                seen = np.fromiter((numbers[w] for x in words for w in x), np.int64, sum(map(len, words)))
                new = np.bincount(seen, minlength=len(numbers))
                new[:len(counts)] += counts
                counts = new
                if len(numbers) > 500_000:
                    yield send()
                    numbers, counts = Numbers(), np.zeros(0, np.int64)
        yield send()

    def store_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = merged(table)
        shelf.put(f"words-{part}", keys)
        shelf.put(f"counts-{part}", counts[:, 0])
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())]})

    found = {r["part"]: r for r in texts.mapInArrow(count_words, _COUNTS).groupBy("part").applyInArrow(
        store_words, "part int, words long, tokens long").collect()}
    for p in set(range(parts)) - set(found):
        shelf.put(f"words-{p}", np.zeros(0, np.uint64))
        shelf.put(f"counts-{p}", np.zeros(0, np.int64))
    sizes = [found[p]["words"] if p in found else 0 for p in range(parts)]
    words = Vocabulary(shelf, sizes)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(Shelf(shelf.uri), sizes)
        held: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return _sent([(p, *packed(keys[r], counts[r])) for p, r in by_part(pair_part(keys, parts), parts)])

        for batch in batches:
            for low in range(0, batch.num_rows, BATCH):
                ids, _ = own.numbered(batch.column(0)[low:low + BATCH].to_pylist())
                pairs = (ids[:-1].astype(np.uint64) << np.uint64(32)) | ids[1:].astype(np.uint64)
                held.append(pairs[ids[1:] != own.size + 1])  # none from an end to the next start
                if sum(map(len, held)) > HELD_PAIRS:
                    yield send()
        if held:
            yield send()

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, counts = merged(table)
        counts = counts[:, 0]
        shelf.put(f"pairs-{part}", keys)
        shelf.put(f"pair-counts-{part}", counts.astype(np.uint32))
        left, right = keys >> np.uint64(32), keys & np.uint64(2 ** 32 - 1)
        none = np.zeros(len(keys), np.int64)
        # of each word: pairs that it ends, and those that it begins which occur once, twice, more often
        ids, sums = summed(np.concatenate([right, left]), np.concatenate([
            np.stack([none + 1, none, none, none], 1), np.stack([none, counts == 1, counts == 2, counts > 2], 1)]))
        where = np.minimum(np.searchsorted(words.offsets, ids, "right") - 1, parts)
        rows = [(p, *packed(ids[r], *sums[r].T)) for p, r in by_part(where, parts + 1)]
        many = [_how_many(counts)] + [None] * (len(rows) - 1)
        return pa.Table.from_batches([_sent(rows)]).append_column("many", pa.array(many, pa.list_(pa.int64())))

    counted = stored(texts.mapInArrow(count_pairs, _COUNTS).groupBy("part").applyInArrow(
        store_pairs, _COUNTS + ", many array<bigint>"), "pair-statistics")

    def store_words_of_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        ids, sums = merged(table.select(["part", "keys", "counts"]), 4)
        dense = np.zeros((sizes[part] if part < parts else 2, 4), np.uint32)
        dense[ids.astype(np.int64) - words.offsets[part]] = sums
        shelf.put(f"statistics-{part}", dense)
        return pa.table({"part": pa.array([part], pa.int32()), "many": pa.array([_how_many(dense[:, 0])], pa.list_(pa.int64())),
                         "kinds": [int((dense[:, 0] > 0).sum())], "pairs": [int(dense[:, 0].sum(dtype=np.int64))]})

    of_words = {r["part"]: r for r in counted.groupBy("part").applyInArrow(
        store_words_of_pairs, "part int, many array<bigint>, kinds long, pairs long").collect()}
    for p in set(range(parts + 1)) - set(of_words):
        shelf.put(f"statistics-{p}", np.zeros((sizes[p] if p < parts else 2, 4), np.uint32))
    of_pairs = counted.where("many is not null").agg(*[F.sum(F.get("many", F.lit(k))) for k in range(4)]).first()
    many = [sum(r["many"][k] for r in of_words.values()) for k in range(4)]
    kinds, pairs = (sum(r[c] for r in of_words.values()) for c in ("kinds", "pairs"))
    return {"sizes": sizes, "texts": size[0], "tokens": size[0] + sum(r["tokens"] for r in found.values()),
            "pair_off": discounts([n or 0 for n in of_pairs]), "word_off": discounts(many), "many": many,
            "kinds": kinds, "pairs": pairs}


def probabilities(model: dict, shelf: Shelf, words: Vocabulary, ids: np.ndarray, size: np.ndarray) -> tuple:
    """For each token after a start: its probability, and its count in the training texts."""
    parts = words.parts
    known, back = np.unique(ids, return_inverse=True)
    stats, count = np.zeros((len(known), 4)), np.zeros(len(known))
    where = np.searchsorted(words.offsets, known, "right") - 1
    for p, rows in by_part(np.where(known < 0, parts + 1, np.minimum(where, parts)), parts + 1):
        at = known[rows] - words.offsets[p]
        stats[rows] = shelf.get(f"statistics-{p}", np.uint32, 4)[at]
        count[rows] = shelf.get(f"counts-{p}", np.int64)[at] if p < parts else model["texts"]

    def off(n: np.ndarray, by: np.ndarray) -> np.ndarray:
        return by[np.minimum(n, 3).astype(np.int64)]

    # alone: by how many different words it follows; what is taken off goes to all words alike
    if model["pairs"]:
        m, d = model["many"], model["word_off"]
        spare = (d[1] * m[0] + d[2] * m[1] + d[3] * (model["kinds"] - m[0] - m[1])) / model["pairs"]
        alone = np.maximum(stats[:, 0] - off(stats[:, 0], d), 0) / model["pairs"] + spare / (words.size + 2)
    else:
        alone = np.full(len(known), 1 / (words.size + 2))
    begun = stats[:, 1:] @ model["pair_off"][1:]
    spare = np.divide(begun, count, out=np.ones(len(known)), where=count > 0)

    after = np.ones(len(ids), bool)
    after[np.cumsum(size) - size] = False  # every token but the starts
    now = np.flatnonzero(after)
    left, right = back[now - 1], back[now]
    p = spare[left] * alone[right]
    both = np.flatnonzero((known[left] >= 0) & (known[right] >= 0))
    pairs, again = np.unique((known[left[both]].astype(np.uint64) << np.uint64(32)) | known[right[both]].astype(np.uint64),
                             return_inverse=True)
    times = np.zeros(len(pairs))
    for part, rows in by_part(pair_part(pairs, parts), parts):
        keys = shelf.get(f"pairs-{part}", np.uint64)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, pairs[rows]), len(keys) - 1)
            times[rows] = np.where(keys[at] == pairs[rows], shelf.get(f"pair-counts-{part}", np.uint32)[at], 0)
    seen = times[again]
    p[both] += np.divide(seen - off(seen, model["pair_off"]), count[left[both]], out=np.zeros(len(both)), where=seen > 0)
    return p, count[right]


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's log10 probability under a model of those outside its held-out fold.

    Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training texts hold),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone), ``score`` and ``perplexity``."""
    held_out = fold(F.col(id_col), FOLDS) == HELD_OUT
    text = utf8(F.col(text_col)).alias("text")
    shelf = Shelf(scratch_dir(docs.sparkSession, "language-model"))
    model = train(docs.where(~held_out).select(text), shelf)
    total, kinds = model["tokens"], sum(model["sizes"]) + (model["texts"] > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Shelf(shelf.uri)
        words = Vocabulary(own, model["sizes"])
        for whole in batches:
            for low in range(0, whole.num_rows, BATCH):
                batch = whole.slice(low, BATCH)
                ids, size = words.numbered(batch.column(2).to_pylist())
                p, count = probabilities(model, own, words, ids, size)
                at = np.cumsum(size - 1) - (size - 1)
                base = np.log10((count + 0.1) / (total + 0.1 * (kinds + 1)))
                score = np.add.reduceat(np.log10(p), at)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), pa.array(size - 1), pa.array(np.add.reduceat((count > 0).astype(np.int64), at)),
                    pa.array(np.full(len(size), total)), pa.array(np.add.reduceat(base, at)), pa.array(score),
                    pa.array(10 ** np.minimum(300, -score / (size - 1)))], names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double, perplexity double")
    names = [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    return docs.select(id_col, held_out.alias("held_out"), text).mapInArrow(run, schema)
