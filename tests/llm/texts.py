"""Made-up texts with odd rows, for the tests of this folder."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, score string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def documents(spark, texts):
    """Rows with a text each, and columns that clash with names used inside operators."""
    return spark.createDataFrame(
        [(n, t, [None, "en", "fr"][n % 3], "ab"[n % 2], "row", 7, "s") for n, t in enumerate(texts)], SCHEMA)


def odd_texts(seed=1, groups=12):
    r = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Ne", "pu", "ré") for b in ("ra", "ti", "sso", "v", "x.", "z,")]

    def text(n):
        return " ".join(r.choice(vocabulary) for _ in range(n))

    out = [None, "", " \n\t", "one", "one", "ONE two", "a b c d e", "﻿<|endoftext|> x", "word " * 30_000]
    for _ in range(groups):
        base = text(r.randrange(20, 90)).split()
        for _ in range(r.randrange(1, 9)):
            copy = list(base)
            for _ in range(r.randrange(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            out.append(r.choice([" ", "  ", "\n"]).join(copy))
    return out


def lowest_reachable(ids, links):
    """The smallest id that each id can reach over pairs of ids."""
    up = {i: i for i in ids}

    def find(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
