"""Toxic spans by a linear-chain conditional random field.

Only whole documents are labelled, so tokens get their labels first: a token of a
toxic document is toxic when it begins like words that many toxic documents and
hardly any clean one hold, behind many different words (copies of one text repeat
the word before as well).  A two-state field is fitted to these tokens.  Forward and
backward passes give each token's marginal probability; a document's score is its
highest one, and its offending spans are the tokens at 0.5 or more.

The model is fitted in one task to a bounded sample (``SAMPLE``); all texts are
scored where they lie.  Without a toxic example every score is 0.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokestream.llm.labels import fold, training_labels
from spokestream.llm.tables import utf8

FOLDS, HELD_OUT = 3, 1
THRESHOLD = 0.7
SAMPLE = 6_000      # labelled documents that a model is fitted to
BUCKETS = 2 ** 17    # hashed features
CONTEXT = 16         # tokens of a training sequence
CACHED_WORDS = 200_000
BATCH = 500            # texts whose words are held at a time
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = ".,;:!?|\"'()[]{}*#$%&-"


def word_features(word: bytes) -> tuple[int, int, int]:
    """Hashed first four and five letters and the whole word, in lower case."""
    w = word.decode("utf-8", "replace").lower().strip(_EDGES)
    return tuple(zlib.crc32(f"{len(p)}{k}{p}".encode()) % (BUCKETS - 1) + 1
                 for k, p in (("<", w[:4]), ("<", w[:5]), ("=", w)))


def chain(a, b, c, d, block: int = 128) -> np.ndarray:
    """All r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]), from r[-1] = 1.

    Steps compose like 2x2 matrices: blocks are composed side by side, joined one
    after the other, and then walked side by side from their known starts."""
    n = len(a)
    rows = -(-n // block)
    pad = [np.concatenate([x, np.full(rows * block - n, y)]).reshape(rows, block).T.copy()
           for x, y in ((a, 1.0), (b, 0.0), (c, 0.0), (d, 1.0))]
    p, q, u, v = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for a, b, c, d in zip(*pad):
        p, q, u, v = a * p + b * u, a * q + b * v, c * p + d * u, c * q + d * v
        scale = 1 / np.maximum(np.maximum(p, q), np.maximum(u, v))
        p, q, u, v = p * scale, q * scale, u * scale, v * scale
    start, r = np.empty(rows), 1.0
    for k, (e, f, g, h) in enumerate(zip(p.tolist(), q.tolist(), u.tolist(), v.tolist())):
        start[k] = r
        r = (e * r + f) / (g * r + h)
    out, r = np.empty((block, rows)), start
    for k, (a, b, c, d) in enumerate(zip(*pad)):
        out[k] = r = (a * r + b) / (c * r + d)
    return out.T.reshape(-1)[:n]


def sides(emission: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of the toxic state at each token from the tokens up to it, and from those after it.

    ``emission``: log-odds of each token alone; ``first``: whether it starts a text;
    ``change[i, j]``: weight of state j after state i."""
    e, m = np.exp(np.clip(emission, -25, 25)), np.exp(change)
    last = np.append(first[1:], True)
    forward = chain(np.where(first, 0, e * m[1, 1]), np.where(first, e, e * m[0, 1]),
                    np.where(first, 0, m[1, 0]), np.where(first, 1, m[0, 0]))
    after = np.append(e[1:], 1.0)
    backward = chain(*(x[::-1] for x in (
        np.where(last, 0, m[1, 1] * after), np.where(last, 1, m[1, 0]),
        np.where(last, 0, m[0, 1] * after), np.where(last, 1, m[0, 0]))))[::-1]
    return forward, backward


def marginals(emission: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probability of the toxic state at each token."""
    forward, backward = sides(emission, first, change)
    odds = forward * backward
    return odds / (1 + odds)


def pair_marginals(emission: np.ndarray, forward: np.ndarray, backward: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probabilities of the states of each token and the next one, as ``[state, next state, token]``.
    They mean nothing where the next token starts another text."""
    before = np.stack([np.ones(len(forward) - 1), forward[:-1]])
    after = np.stack([np.ones(len(forward) - 1), np.exp(np.clip(emission[1:], -25, 25)) * backward[1:]])
    joint = np.exp(change)[:, :, None] * before[:, None] * after[None]
    return joint / joint.sum(axis=(0, 1))


def telling_features(doc: np.ndarray, before: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features whose tokens count as toxic, from all tokens of the sample.

    For each token its document, the word before it and its features, one a column;
    ``toxic`` is each document's label.  A feature needs more toxic documents than a random
    one would hold by chance and no others, and about as many different words before it."""
    bad = toxic[doc] == 1
    least = max(3.0, 10 / -math.log(min(max(toxic.mean(), 1e-6), 0.5)))

    def different(values: np.ndarray) -> np.ndarray:
        seen = np.concatenate([features[bad, k].astype(np.int64) * 2 ** 32 + values[bad] for k in range(features.shape[1])])
        return np.bincount(np.unique(seen) // 2 ** 32, minlength=BUCKETS)

    clean = sum(np.bincount(features[~bad, k], minlength=BUCKETS) for k in range(features.shape[1]))
    docs, words = different(doc), different(before)
    return np.flatnonzero((docs >= least) & (words >= np.maximum(least, 0.25 * docs)) & (clean <= 0.1 * docs))


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the hashed features (the first is the bias) and of state changes."""
    words: dict[bytes, int] = {}
    split = [np.array([words.setdefault(w, len(words)) for w in t.split()], dtype=np.int32) for t in texts]
    weights, change = np.zeros(BUCKETS), np.zeros((2, 2))
    weights[0] = -25.0
    if not words or not toxic.any():
        return weights, change
    table = np.fromiter((f for w in words for f in word_features(w)), np.int32, 3 * len(words)).reshape(-1, 3)
    doc = np.repeat(np.arange(len(split), dtype=np.int32), [len(s) for s in split])
    token = np.concatenate(split)
    words.clear()
    split.clear()
    seeds = telling_features(doc, np.roll(token, 1), table[token], toxic)
    label = np.isin(table, seeds).any(axis=1)[token] & (toxic[doc] == 1)
    if not label.any():
        return weights, change

    # sequences of equal length: all with a toxic token, and as many again and more without
    whole = len(token) // CONTEXT * CONTEXT
    if not whole:
        return weights, change
    tokens, labels = token[:whole].reshape(-1, CONTEXT), label[:whole].reshape(-1, CONTEXT)
    hit = labels.any(axis=1)
    other = np.flatnonzero(~hit)
    other = other[:: max(1, len(other) // (2 * int(hit.sum()) + 4000))]
    pick = np.concatenate([np.flatnonzero(hit), other])
    x, y = table[tokens[pick]], labels[pick].astype(float)
    first = np.zeros(x.shape[:2], bool)
    first[:, 0] = True
    first, y = first.ravel(), y.ravel()
    used, x = np.unique(x.reshape(-1, x.shape[-1]), return_inverse=True)
    x = x.reshape(len(y), -1)
    w, bias, moved = np.zeros(len(used)), -4.0, [np.full(len(used), 1e-3), 1e-3, np.full((2, 2), 1e-3)]
    rest = ~first[1:]
    y2 = np.array([[((1 - y[:-1]) * (1 - y[1:]))[rest].sum(), ((1 - y[:-1]) * y[1:])[rest].sum()],
                   [(y[:-1] * (1 - y[1:]))[rest].sum(), (y[:-1] * y[1:])[rest].sum()]])
    for _ in range(rounds):
        e = bias + w[x].sum(axis=1)
        forward, backward = sides(e, first, change)
        gap = y - forward * backward / (1 + forward * backward)
        grad = np.bincount(x.ravel(), np.repeat(gap, x.shape[1]), len(used)) - 0.02 * w
        grad2 = y2 - pair_marginals(e, forward, backward, change)[:, :, rest].sum(axis=2) - 0.1 * change
        for k, g in enumerate((grad, gap.sum(), grad2)):
            moved[k] = moved[k] + g * g
        w += 0.5 * grad / np.sqrt(moved[0])
        bias += 0.2 * gap.sum() / math.sqrt(moved[1])
        change += 0.05 * grad2 / np.sqrt(moved[2])
    weights[used], weights[0] = w, bias
    return weights, change


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field to at most ``sample`` labelled documents outside the held-out fold."""
    known = training_labels(labels, "toxic", FOLDS, HELD_OUT, sample)
    rows = (docs.select("doc_id", utf8(F.col("text")).alias("text"))
            .join(F.broadcast(known), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")
            .select("text", "label"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for b in batches:
            texts += b.column(0).to_pylist()
            toxic += b.column(1).to_pylist()
        weights, change = fit(texts, np.array(toxic, dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "change": [change.tobytes()]})

    found = rows.mapInArrow(run, "weights binary, change binary").first()
    if found is None:
        return fit([], np.zeros(0, np.int64))
    return np.frombuffer(bytes(found[0])), np.frombuffer(bytes(found[1])).reshape(2, 2)


def tag(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text") -> DataFrame:
    """Each row (in ``row``) with ``score`` and ``spans``, its offending tokens as ``start`` and
    ``end`` in code points, end exclusive.  A null text is empty and scores 0."""
    weights, change = model
    keep = np.flatnonzero(weights)
    sparse = docs.sparkSession.sparkContext.broadcast((keep, weights[keep], change))
    schema = T.StructType([T.StructField("row", docs.schema)] + T._parse_datatype_string(
        "score double, spans array<struct<start:bigint,end:bigint>>").fields)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep, values, change = sparse.value
        weights = np.zeros(BUCKETS)
        weights[keep] = values

        class Scores(dict):
            def __missing__(self, word):
                self[word] = score = weights[0] + sum(weights[f] for f in word_features(word))
                return score

        scores = Scores()
        for batch in (whole.slice(low, BATCH) for whole in batches for low in range(0, whole.num_rows, BATCH)):
            if len(scores) > CACHED_WORDS:
                scores.clear()
            texts = batch.column(1).to_pylist()
            split = [t.split() for t in texts]
            size = np.array([len(s) for s in split], dtype=np.int64)
            best, spans = np.zeros(len(texts)), [[] for _ in texts]
            if len(keep) > 1 and size.sum():
                e = np.fromiter((scores[w] for s in split for w in s), float, int(size.sum()))
                at = np.cumsum(size) - size
                full = np.flatnonzero(size)
                first = np.zeros(len(e), bool)
                first[at[full]] = True
                p = marginals(e, first, change)
                best[full] = np.maximum.reduceat(p, at[full])
                for k in np.flatnonzero(best >= 0.5):
                    bad = set(np.flatnonzero(p[at[k]:at[k] + size[k]] >= 0.5).tolist())
                    spans[k] = [{"start": m.start(), "end": m.end()}
                                for j, m in enumerate(_TOKEN.finditer(texts[k].decode("utf-8", "replace"))) if j in bad]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best), pa.array(spans, spans_type)],
                                             ["row", "score", "spans"])

    return docs.select(F.struct("*").alias("row"), utf8(F.col(text_col)).alias("text")).mapInArrow(run, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision for every document, learnt outside its held-out fold."""
    tagged = tag(docs.select("doc_id", "text"), train(docs, labels)).select("row.doc_id", "score", "spans")
    return tagged.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
