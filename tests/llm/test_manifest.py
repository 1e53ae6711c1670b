"""The manifest against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spokestream.llm import manifest
from tests.llm.texts import documents, odd_texts


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """Top of a tree, and per leaf the siblings before and after it on each level."""
    level, under, paths = list(leaves), [[n] for n in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = range(0, len(level), 3)
        for a in runs:
            for k in range(a, min(a + 3, len(level))):
                for leaf in under[k]:
                    paths[leaf].append(("".join(level[a:k]), "".join(level[k + 1:a + 3])))
        level, under = [h(*level[a:a + 3]) for a in runs], [sum(under[a:a + 3], []) for a in runs]
    return level[0], paths


def expected(rows, received):
    """Result by doc_id of rows (doc_id, source, ...) against received rows by doc_id."""
    sources, out = {}, {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: tree([h(*map(encoded, r)) for r in sources[s]]) for s in names}
    root, on = tree([tops[s][0] for s in names])
    for s, above in zip(names, on):
        for row, path in zip(sources[s], tops[s][1]):
            leaf, path = h(*map(encoded, row)), path + above
            folded = h(*map(encoded, received[row[0]])) if row[0] in received else None
            for before, after in path:
                folded = folded and h(before, folded, after)
            out[row[0]] = (leaf, tops[s][0], root, h(*(a + b for a, b in path)), folded, folded == root)
    return out


@pytest.mark.parametrize("levels", [6, 1, 2])  # with few levels a block, many tiers of blocks
def test_manifest_equals_plain_python(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    docs = documents(spark, odd_texts(7) + ["line\nbreak"] * 5).withColumn("n_chars", F.length("text"))
    names = F.array(F.lit(None), F.lit(""), F.lit("a"), F.lit("é"), F.lit("-"), F.lit("hot"), F.lit("hot"), F.lit("hot"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") == 3, "single").otherwise(names[(F.col("doc_id") * 5 % 8).cast("int")]))
    copy = docs.where("doc_id != 9").withColumn("text", F.translate("text", "\n", ""))
    rows = [[tuple(r) for r in d.select(*manifest.COLUMNS).collect()] for d in (docs, copy)]
    got = {r.doc_id: tuple(r)[1:] for r in manifest.Manifest(docs).check(copy).collect()}
    want = expected(rows[0], {r[0]: r for r in rows[1]})
    assert got == want
    assert {True, False} == {w[-1] for w in want.values()}


def test_repeated_single_and_no_rows(spark):
    docs = documents(spark, ["x", None]).withColumn("n_chars", F.lit(None).cast("long"))
    without_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    twice = docs.unionByName(docs).unionByName(without_id)
    assert [r.verified for r in manifest.Manifest(twice).check(twice).collect()] == [True] * 6
    one = docs.limit(1)
    row = manifest.Manifest(one).check(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h()
    assert manifest.Manifest(docs.limit(0)).check(docs).count() == 0
