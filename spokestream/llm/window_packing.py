"""Packing tokenised documents into training windows of several lengths.

Whole windows are cut off long documents.  What remains of each goes to the
smallest tier of windows that holds it.  Long windows are packed first; their gaps
are filled by the largest remainders of shorter tiers that fit, and the last gap
by a cut.  Windows of one length form step groups with equally many tokens.

Each task packs its own rows and hands at most a few remainders on from batch to
batch, so nothing is shuffled, and a task that runs again writes the same windows.
Only a task's last window needs padding.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokestream.llm.tables import utf8

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 2 ** 16  # tokens of a full step group
END_ID = 2
CACHED_WORDS = 150_000   # of a generation
TOGETHER = 64            # words that the tokenizer gets in one string
STRINGS = 32             # strings it gets at once; what it returns takes far more memory than the ids
MARK = b"\x01"           # stands between them
TEXTS, TEXT_BYTES = 1000, 2 ** 24  # encoded at once
PACKED = 500             # documents packed at once
PUNCTUATION = b'.,;:!?*#$%&()[]{}<>=+-_/|"^~@'

_PIECE = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "window int, step_group long")


class WordIds:
    """Token ids of words as little-endian bytes, found once per distinct word.

    The tokenizer splits at white space itself, so a text's ids are its words' ids
    in a row.  Words are kept in two generations: when the younger is full, the older
    is dropped, and with it the words that did not occur meanwhile."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        mark = self._ids([MARK.decode()])[0]
        self.mark = mark[0] if len(mark) == 1 else None
        # some vocabularies mark the tokens that end a word
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ending = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ending[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined_ids(self, words: list[bytes], between: bytes) -> np.ndarray:
        joined = [between.join(words[k:k + TOGETHER] + [b""]).decode("utf-8", "replace")
                  for k in range(0, len(words), TOGETHER)]
        return np.concatenate([np.zeros(0, np.uint32)] + [
            np.fromiter(chain.from_iterable(self._ids(joined[k:k + STRINGS])), np.uint32)
            for k in range(0, len(joined), STRINGS)])

    def _keep(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        self.known.update(zip(words, (data[a:b] for a, b in zip((starts * 4).tolist(), (ends * 4).tolist()))))

    def _learn(self, words: list[bytes]) -> None:
        """Add words, many in a string.  Words of plain letters end with their ending token, others
        with a mark that follows them."""
        plain = [w for w in words if w.isalpha()]
        ids = self._joined_ids(plain, b" ")
        ends = np.flatnonzero(self.ending[ids]) + 1
        if len(ends) == len(plain):
            self._keep(plain, ids, np.append(0, ends[:-1]), ends)
            words = [w for w in words if not w.isalpha()]
        alone = [w for w in words if self.mark is None or MARK in w]
        if alone:
            self.known.update(zip(alone, (array("I", x).tobytes()
                                          for x in self._ids([w.decode("utf-8", "replace") for w in alone]))))
            words = [w for w in words if w not in self.known]
        ids = self._joined_ids(words, b" " + MARK + b" ")
        ends = np.flatnonzero(ids == self.mark)
        self._keep(words, ids, np.append(0, ends[:-1] + 1), ends)

    def _find(self, words: list[bytes]) -> None:
        """Have all these words among the known ones."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = [w for w in words if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        new = [w for w in new if w not in known]
        # punctuation behind a letter or digit is a token sequence of its own
        ended = {w: len(core) for w in new if (core := w.rstrip(PUNCTUATION)) != w
                 and core[-1:].isalnum() and b"<|" not in w}
        parts = {part for w, n in ended.items() for part in (w[:n], w[n:])}
        parts.update(w for w in new if w not in ended)
        known.update((w, older[w]) for w in parts if w in older)
        self._learn([w for w in parts if w not in known])
        known.update((w, known[w[:n]] + known[w[n:]]) for w, n in ended.items())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts, which are given as UTF-8."""
        texts = texts.view(pa.string())
        # the tokenizer lower-cases, but for its control strings
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        self._find(distinct)
        ids = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        # the words' ids lie in a row, so a text's are a slice of them
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(at, at[1:])]

    def forget(self) -> None:
        """Give the memory of the known words back to the system."""
        self.known, self.older = {}, {}
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _word_ids(path: str, changed: int) -> WordIds:
    """The tokenizer of this process, kept for its next tasks."""
    return WordIds(path)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are encoded together: limited in number and, but for single texts, in bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(texts):
        before = ends[low - 1] if low else 0
        high = min(low + TEXTS, max(low + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right"))))
        yield low, high
        low = high


class Packer:
    """Places pieces (document, start, length) of a task in windows."""

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS):
        self.tiers, self.base, self.sequences, self.groups = tiers, task << 33, 0, 0
        self.open_groups: dict[int, tuple[int, int]] = {}
        self.rest: list[tuple[int, int, int]] = []  # (length, document, start), by length

    def _window(self, size: int, pieces: list[tuple[int, int, int]]) -> Iterator[tuple]:
        group, left = self.open_groups.get(size, (0, 0))
        if left <= 0:
            group, left = self.base + self.groups, STEP_TOKENS
            self.groups += 1
        self.open_groups[size] = group, left - size
        at = 0
        for length, doc, start in pieces:
            yield doc, start, length, self.base + self.sequences, at, size, group
            at += length
        self.sequences += 1

    def add(self, doc: int, length: int) -> Iterator[tuple]:
        """Take a document; yields its whole windows."""
        most, start = self.tiers[-1], 0
        while length - start >= most:
            yield from self._window(most, [(most, doc, start)])
            start += most
        if length > start:
            insort(self.rest, (length - start, doc, start))

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Fill windows from the remainders, longest first; unless ``last``, what can't
        fill a window waits."""
        held = sum(x[0] for x in self.rest)
        while self.rest:
            size = next(t for t in self.tiers if t >= self.rest[-1][0])
            if held < size:
                fits = [t for t in self.tiers if t <= held]
                if not last:
                    return
                size = fits[-1] if fits else self.tiers[-1]
            gap, pieces = size, []
            while gap and self.rest:
                at = bisect_right(self.rest, (gap, float("inf"), 0))
                length, doc, start = self.rest.pop(at - 1 if at else 0)
                if length > gap:
                    insort(self.rest, (length - gap, doc, start + gap))
                    length = gap
                pieces.append((length, doc, start))
                gap -= length
            held -= size - gap
            yield from self._window(size, pieces)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of documents placed in windows.

    ``tokenizer_path`` is a file of the tokenizers library that every executor can read.
    A document is its ids and ``end_id``; a null text is empty.  Returns for each piece its
    document's id, ``start`` in the document, ``length``, ``ids`` (little-endian, 32 bits),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``window`` (the sequence's full
    length) and ``step_group``."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]
                          + T._parse_datatype_string(_PIECE).fields)
    names = [f.name for f in schema.fields]
    end = end_id.to_bytes(4, "little")

    def pieces(words: WordIds, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId())
        kept: dict[int, tuple] = {}  # documents with a remainder that waits
        count, kinds = 0, None

        def rows(placed) -> pa.RecordBatch:
            out = [(kept[d][0], start, n, kept[d][1][4 * start:4 * (start + n)], len(kept[d][1]) // 4, *where)
                   for d, start, n, *where in placed]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(names), kinds)], names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(),
                     pa.int64(), pa.int32(), pa.int64()]
            ids = batch.column(0).to_pylist()
            texts = chain.from_iterable(words.encode(batch.column(1)[a:b]) for a, b in _slices(batch.column(1)))
            for low in range(0, len(ids), PACKED):
                placed = []
                for key, text in zip(ids[low:low + PACKED], texts):
                    kept[count] = key, text + end
                    placed += packer.add(count, len(text) // 4 + 1)
                    count += 1
                placed += packer.pack()
                yield rows(placed)
                waiting = {x[1] for x in packer.rest}
                kept = {d: kept[d] for d in waiting}
        if kinds:
            yield rows(packer.pack(last=True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path, os.stat(tokenizer_path).st_mtime_ns)
        try:
            yield from pieces(words, batches)
        finally:
            words.forget()  # the process lives on and may next work on something else

    return docs.select(id_col, utf8(docs[text_col]).alias("text")).mapInArrow(pack, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum instead of its ids."""
    pieces = pack_documents(docs, tokenizer_path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")
