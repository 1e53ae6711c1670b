"""Token pairs against both tokenizers run over whole texts, with all links counted in a dictionary."""

import hashlib
import os
from collections import Counter

import pytest

from spokestream.llm import token_alignment
from tests.llm.texts import documents, odd_texts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SPACES = ["a\r\n b", "\t a \t b\r\r\n x", "a\x85 b\xa0  c　 d  ", "\n\n a", " ", "  ", "\n", "a\x1c  b!\x1cc", "a \n\n\n b\n",
          "it's, he'LL 'tis x'sabc", "▁a b", "x\x00y", "<s> </s><|endoftext|> <0x0A>", "ﬁ ① é \U0001d4b3 café.",
          "日本語。文", "a.b,c;d--e__f 12.5% x2.y ².3", "Ab" * 4000, "))\r;\r \r", "×a ÿ.b́,c"]


def tokens(texts):
    """Ids and bytes of both sides' tokens of each text, found without any cache."""
    aligner = token_alignment.Aligner(*FILES)
    for text in texts:
        whole = " " + (text or "")
        a, b = aligner.a.encode(whole, add_special_tokens=False).ids, aligner.b.encode(text or "")
        spelt = [[known[i] for i in ids] for known, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))]
        yield list(zip(zip(a, spelt[0]), zip(b, spelt[1]))) and text and all(
            b"".join(s) == whole.encode() for s in spelt) and (list(zip(a, spelt[0])), list(zip(b, spelt[1])))


def ends(side):
    at, out = 0, {}
    for token, spelt in side:
        at += len(spelt)
        out[at] = token
    return out


def expected(texts):
    found, counts = [], Counter()
    for sides in tokens(texts):
        if not sides:
            found.append(None)
            continue
        a, b = map(ends, sides)
        both = sorted(a.keys() & b.keys())
        groups, low = [], 0
        for high in both:
            groups.append("|".join(",".join(str(t) for at, t in side.items() if low < at <= high) for side in (a, b)))
            low = high
        links = [(a[x], b[x]) for x in both]
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for x in found:
        if x is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            a, b, groups, links = x
            yield (a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                   sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


@pytest.mark.parametrize("small", [False, True])
def test_pairs_equal_whole_texts(spark, monkeypatch, small):
    if small:  # many blocks, several rounds of merging, and a cache that overflows
        for name, value in (("BLOCK_DOCS", 7), ("FAN_IN", 2), ("CACHED_CHUNKS", 50), ("BLOCK_BYTES", 2000)):
            monkeypatch.setattr(token_alignment, name, value)
    texts = SPACES + [t for t in odd_texts(9) if len(t or "") < 50_000]
    docs = documents(spark, texts).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.aligned_documents(docs, *FILES).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_no_rows_and_broken_text(spark):
    docs = documents(spark, ["a b"])
    assert token_alignment.aligned_documents(docs.limit(0), *FILES).count() == 0
    broken = docs.selectExpr("doc_id", "cast(unhex('41ff42') as string) as text")  # not UTF-8, made up for the test
    assert tuple(token_alignment.aligned_documents(broken, *FILES).first()) == (0,) * 7 + ("",)
