"""Tokens of two tokenizers that end together in the same texts, and how usual each pair is.

A text's tokens are cut into groups where a token of either side ends at the same byte; the two
last tokens of a group are linked.  How well a link stands for its tokens shows only in the
whole corpus, so every pair must be counted before any text gets its figures:

1. Tasks tokenise their texts and keep the records (pair, document, times) sorted by the second
   tokenizer's id, dealt out by ranges of that id and compressed, beside the documents' own figures.
2. Each task adds up its records to one sorted run a range.  Runs are merged with a heap, a bounded
   number at a time, until one is left; as all pairs of an id come in a row, so does its maximum.
3. The counts stream back over each block's records, which lie in the same order.

Two tokens that end together are such that one is the end of the other, so there are no more
pairs than endings of tokens: some hundred thousand, however large the corpus is.

A null or empty text has no tokens, nor has one whose tokens don't spell it byte by byte; their
figures are 0 and their digest is an empty text.  Repeated rows count as often as they stand.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokestream.llm.shelf import Shelf
from spokestream.llm.tables import stored
from spokestream.session import scratch_dir

RANGES = 16              # of the second tokenizer's ids
FAN_IN = 64              # runs merged at once
BLOCK_DOCS = 1000        # documents whose records are sorted together
BLOCK_BYTES = 8_000_000  # and their text
CACHED_CHUNKS = 300_000  # some 150 MB

_FIGURES = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK = ", ".join(f"{c} array<long>" for c in _FIGURES) + ", digests array<string>, records array<binary>, runs array<binary>"
_RESULT = ", ".join(f"{c} long" for c in (*_FIGURES, "n_best", "count_sum")) + ", groups_sha256 string"

# white space other than blank and line feed, also what only some Unicode versions count as such
_OTHER_SPACE = "\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff"
_LETTER, _SIGN = r"[A-Za-zÀ-ÖØ-öø-ɏ]", r"!-/:-@\[-`{-~"
# white space and the word behind it, or what follows a word's letters: no token goes on from one into the next
_CHUNK = re.compile(rf"[ \n]*+{_LETTER}++(?=[ \n{_SIGN}]|\Z)"
                    rf"|[ \n]*+[^ \n]++(?:(?<=[{_OTHER_SPACE}])[ \n]++[^ \n]*+)*+|[ \n]++")
_ACROSS = re.compile(rf"[^▁]▁|\n|{_LETTER}[{_SIGN}]")


def _packed(values: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending numbers and their times, compressed."""
    steps = np.diff(values, prepend=0)
    return zstandard.compress(np.concatenate([steps, times]).astype(np.int64).tobytes(), 1)


def _unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, times = np.frombuffer(zstandard.decompress(run), np.int64).reshape(2, -1)
    return np.cumsum(steps), times


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their times."""
    if not len(keys):
        return keys, times
    by = np.argsort(keys)
    keys, times = keys[by], times[by]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times, first)


class Aligner:
    """Both tokenizers, and what they make of each chunk of text, found once."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        # byte-level tokens show a byte as a letter: itself if it is printable, else the next one from 256 on
        plain = [x for x in range(256) if 33 <= x <= 126 or 161 <= x <= 255 and x != 173]
        letters = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(sorted({*range(256)} - {*plain}))}
        self.size_a, self.size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(n)) for n in range(self.size_a)]
        pieces = [self.b.id_to_piece(n) for n in range(self.size_b)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("\u2581", " ").encode()
                        for n, p in enumerate(pieces)]
        if any(_ACROSS.search(p) for n, p in enumerate(pieces)
               if not (self.b.is_byte(n) or self.b.is_control(n) or self.b.is_unknown(n))):
            raise ValueError(f"{piece_path} has tokens that go on from a word into the next")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.figures, self.pairs, self.ends = array("q"), array("q"), array("q", [0])

    def learn(self, chunks: list[str]) -> None:
        """Add chunks: their groups as text (none if the tokens don't spell them), figures and links."""
        found_a = self.a.encode_batch_fast(chunks, add_special_tokens=False)
        # the second tokenizer puts a blank before what it gets, so a letter stands between
        found_b = self.b.encode(["a" + c for c in chunks], num_threads=1)
        for chunk, a, b in zip(chunks, found_a, found_b):
            a, b, text = a.ids, b[1:], chunk.encode()
            spelt = b"".join(map(self.bytes_a.__getitem__, a)) == text == b"".join(map(self.bytes_b.__getitem__, b))
            groups = self._grouped(a, b) if spelt else []
            self.number[chunk] = len(self.groups)
            self.groups.append(";".join([f"{x}|{y}"[1:-1].replace("]|[", "|") for x, y in groups]).replace(" ", "")
                               if spelt else None)
            self.figures.extend((len(a), len(b), len(groups)))
            self.pairs.extend([y[-1] * self.size_a + x[-1] for x, y in groups])
            self.ends.append(len(self.pairs))

    def _grouped(self, a: list[int], b: list[int]) -> list[tuple[list[int], list[int]]]:
        """Tokens cut where both sides end."""
        if len(a) == 1 or len(b) == 1:
            return [(a, b)]
        groups, from_a, from_b, j, ahead = [], 0, 0, 0, 0
        for i, x in enumerate(a, 1):
            ahead += len(self.bytes_a[x])
            while ahead > 0 and j < len(b):
                ahead -= len(self.bytes_b[b[j]])
                j += 1
            if ahead == 0:
                groups.append((a[from_a:i], b[from_b:j]))
                from_a, from_b = i, j
        return groups

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its figures and digest; and the records: pair * number of texts + text, times."""
        if len(self.number) > CACHED_CHUNKS:
            self.forget()
        split = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        self.learn(list(set().union(*split).difference(self.number)))
        numbers = [array("q", map(self.number.__getitem__, chunks)) for chunks in split]
        digests = []
        for k, chunks in enumerate(numbers):
            groups = [self.groups[n] for n in chunks]
            if None in groups:
                numbers[k], groups = array("q"), []
            digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        doc = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        chunk = np.frombuffer(b"".join(numbers), np.int64)
        figures = np.zeros((len(texts), 3), np.int64)
        np.add.at(figures, doc, np.frombuffer(self.figures, np.int64).reshape(-1, 3)[chunk])
        key, times = np.unique(doc * len(self.groups) + chunk, return_counts=True)
        doc, chunk = np.divmod(key, max(1, len(self.groups)))
        ends = np.frombuffer(self.ends, np.int64)
        low, size = ends[chunk], ends[chunk + 1] - ends[chunk]
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        pair = np.frombuffer(self.pairs, np.int64)[at]
        return figures, digests, *_summed(pair * len(texts) + np.repeat(doc, size), np.repeat(times, size))


def _decoded(text: bytes | None) -> str | None:
    """A text, or none if it isn't UTF-8."""
    try:
        return text and text.decode()
    except UnicodeDecodeError:
        return None


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of blocks; a text longer than a block has one of its own."""
    size = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(column):
        most = int(np.searchsorted(size, (size[low - 1] if low else 0) + BLOCK_BYTES, side="right"))
        high = min(max(low + 1, most), low + BLOCK_DOCS)
        yield low, high
        low = high


def _merged(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One run from several sorted ones, read side by side with a heap."""
    streams = [zip(*(x.tolist() for x in _unpacked(r))) for r in runs]
    total = [(pair, sum(n for _, n in same)) for pair, same in groupby(merge(*streams), itemgetter(0))]
    pairs, counts = np.array(total, np.int64).reshape(-1, 2).T
    return pairs, counts


def _counted(blocks: DataFrame, shelf: Shelf, size_a: int) -> None:
    """Merge all runs, and put each range's pairs, their counts and whether a count is its second
    id's highest on the shelf."""
    runs = blocks.where("runs is not null").select(
        F.posexplode("runs").alias("range", "run"), F.monotonically_increasing_id().alias("n"))
    left = blocks.where("runs is not null").count()

    def together(key, table):
        pairs, counts = _merged(table["run"].to_pylist())
        return pa.table({"range": [key[0].as_py()], "run": [_packed(pairs, counts)], "n": [key[1].as_py()]})

    def last(key, table):
        pairs, counts = _merged(table["run"].to_pylist())
        _, first, size = np.unique(pairs // size_a, return_index=True, return_counts=True)
        best = counts == np.repeat(np.maximum.reduceat(counts, first), size) if len(pairs) else counts
        shelf.put(f"counts-{key[0].as_py()}", np.stack([pairs, counts, best], 1).astype(np.int64))
        return pa.table({"range": [key[0].as_py()]})

    while left > FAN_IN:
        left = -(-left // FAN_IN)
        runs = runs.withColumn("n", F.xxhash64("n") % left).groupBy("range", "n").applyInArrow(
            together, "range long, run binary, n long")
    runs.groupBy("range").applyInArrow(last, "range long").count()


def aligned_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """How each document's tokens of two tokenizers stand together.

    ``byte_path`` is a file of the tokenizers library with byte-level tokens, ``piece_path`` one of
    sentencepiece; every executor can read both.  Texts are tokenised behind one blank.  Returns the
    id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most usual one of its second token in the corpus), ``count_sum`` (their pairs' counts in the
    corpus, over all links) and ``groups_sha256`` (digest of the ids, as a1,a2|b1;a3|b2,b3)."""
    key = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(key))] + T._parse_datatype_string(_BLOCK).fields)
    shelf = Shelf(scratch_dir(docs.sparkSession, "pair-counts"))
    sides = Aligner(byte_path, piece_path)
    size_a, width = sides.size_a, -(-sides.size_b // RANGES)
    edges = np.arange(1, RANGES) * width * size_a
    del sides

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, kinds = Aligner(byte_path, piece_path), None
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            kinds = kinds or [pa.list_(batch.schema.field(0).type), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()),
                              *[pa.list_(pa.binary())] * 2]
            for low, high in _slices(batch.column(1)):
                part = batch.slice(low, high - low)
                figures, digests, keys, times = aligner.align([_decoded(t) for t in part.column(1).to_pylist()])
                cuts = np.searchsorted(keys, edges * len(part))
                records = [_packed(k, t) for k, t in zip(np.split(keys, cuts), np.split(times, cuts))]
                a, b, links = figures.T.tolist()
                total = _summed(*map(np.concatenate, zip(total, _summed(keys // len(part), times))))
                row = [part.column(0).to_pylist(), a, b, links, links, digests, records, None]
                yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], schema.names)
        if kinds:
            cuts = np.searchsorted(total[0], edges)
            runs = [_packed(k, t) for k, t in zip(*(np.split(x, cuts) for x in total))]
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip([None] * 7 + [runs], kinds)], schema.names)

    texts = docs.select(id_col, F.col(text_col).cast("binary").alias("text"))
    blocks = stored(texts.mapInArrow(tokenise, schema), "token-blocks")
    _counted(blocks, shelf, size_a)
    result = T.StructType([T.StructField(id_col, key)] + T._parse_datatype_string(_RESULT).fields)

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                ids, *figures, digests, records = (batch.column(c)[n].values for c in range(7))
                n_best, count_sum = np.zeros((2, len(ids)), np.int64)
                for k, record in enumerate(records.to_pylist()):
                    keys, times = _unpacked(record)
                    pair, doc = np.divmod(keys, len(ids))
                    known = shelf.get(f"counts-{k}", np.int64, 3)
                    _, count, best = known[np.searchsorted(known[:, 0], pair)].T
                    np.add.at(n_best, doc, best * times)
                    np.add.at(count_sum, doc, count * times)
                yield pa.RecordBatch.from_arrays([ids, *figures, pa.array(n_best), pa.array(count_sum), digests],
                                                 result.names)

    return blocks.where("ids is not null").drop("runs").mapInArrow(add_counts, result)
