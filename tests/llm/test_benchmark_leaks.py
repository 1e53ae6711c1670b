"""Benchmark leaks against brute force over word tuples."""

import hashlib
import random
import re

import numpy as np
import pytest

from spokestream.llm import benchmark_leaks
from tests.llm.texts import LOWER, documents, odd_texts

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, row string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def windows(item):
    return {tuple(item[k:k + 10]) for k in range(max(1, len(item) - 9))} if item else set()


def overlap(text, items):
    """Words, hit words and ids of items with a window in the text."""
    w, hit, found = words(text), set(), set()
    for key, item in items:
        for window in windows(words(item)):
            for p in range(len(w) - len(window) + 1):
                if tuple(w[p:p + len(window)]) == window:
                    hit.update(range(p, p + len(window)))
                    found.add(key)
    listed = sorted(str(k) for k in found if k is not None)
    return len(w), len(hit), len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), bool(hit)


def made_up(seed=4):
    """Texts, and items cut from them, with equal, short, empty and unnamed ones."""
    r = random.Random(seed)
    texts = [t for t in odd_texts(seed) if len(t or "") < 10_000]
    long = [words(t) for t in texts if len(words(t)) > 30]
    items = [(n, " ".join(w[k:k + r.randrange(5, 28)])) for n, w in enumerate(r.sample(long, 12)) for k in [r.randrange(9)]]
    items += [(20, items[0][1]), (20, items[0][1]), (100, items[1][1].upper()), (21, "one"), (22, "ONE, two!"), (23, None),
              (24, " .. "), (None, items[2][1]), (25, "not in any text at all"), (26, " ".join(["word"] * 12))]
    return texts + ["word " * 40, "x" * 50_000, " ".join(long[0] * 5)], items


def test_suffix_array_orders_all_suffixes():
    r = random.Random(1)
    for most in (1, 3, 2 ** 20):
        for _ in range(60):
            w = [r.choice([0, 1, 1, r.randint(1, most)]) for _ in range(r.randrange(40))] + [0]
            found = benchmark_leaks.suffix_array(np.array(w, np.int32)).tolist()
            assert sorted(found) == [p for p, x in enumerate(w) if x]
            suffixes = [w[p:w.index(0, p)] for p in found]
            assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("size", [None, 300])  # with 300 bytes, many shards and blocks
def test_overlap_and_removal(spark, monkeypatch, size):
    if size:
        monkeypatch.setattr(benchmark_leaks, "SHARD_BYTES", size)
        monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", size)
    texts, items = made_up()
    docs, bench = documents(spark, texts), spark.createDataFrame([(*x, "row") for x in items], ITEMS)
    want = {n: overlap(t, items) for n, t in enumerate(texts)}
    assert {r[0]: tuple(r)[1:] for r in benchmark_leaks.document_overlap(docs, bench).collect()} == want
    assert 0 < sum(w[-1] for w in want.values()) < len(want)
    kept = benchmark_leaks.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [n for n, w in want.items() if not w[-1]]


def test_longest_matches(spark):
    texts, items = made_up()
    items = [x for x in items if x[0] not in (20, None)]  # ids that stand for one text
    found = benchmark_leaks.longest_matches(documents(spark, texts), spark.createDataFrame([(*x, "row") for x in items], ITEMS))
    got = {r.item_id: r for r in found.collect()}
    for key, item in items:
        a, most = words(item), 0
        for text in texts:
            b = words(text)
            for i in range(len(a)):
                for j in range(len(b)):
                    n = 0
                    while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                        n += 1
                    most = max(most, n)
        if a and most >= min(10, len(a)):
            r = got[str(key)]
            assert r.n_words == most
            assert words(texts[r.doc_id])[r.doc_word:r.doc_word + most] == a[r.item_word:r.item_word + most]
        else:
            assert str(key) not in got


def test_empty_tables(spark):
    texts, items = made_up()
    docs, bench = documents(spark, texts), spark.createDataFrame([(*x, "row") for x in items], ITEMS)
    assert benchmark_leaks.document_overlap(docs.limit(0), bench).count() == 0
    assert not any(r.contaminated for r in benchmark_leaks.document_overlap(docs, bench.limit(0)).collect())
    assert benchmark_leaks.longest_matches(docs, bench.limit(0)).count() == 0
