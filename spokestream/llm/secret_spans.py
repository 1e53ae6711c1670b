"""Secrets in texts: known forms by pattern, unknown ones by entropy.

Patterns find assignments (``password = ...``), cloud access keys and long
hexadecimal strings.  Any other candidate string counts as a secret when some
window of it has a high Shannon entropy for its character class.  The window
slides along the string; its character counts and entropy are updated by the
character that enters and the one that leaves.  Well-known harmless forms are on
an allow-list, which never suppresses a pattern's finding.

Spans are in code points, end exclusive.  A null text is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_LENGTH = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"

# Whole strings of 20 or more characters that hold a digit, or a capital behind a small letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*([0-9]|[a-z][A-Z]))[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
PIECE = 4096
# Character class: pattern of the whole string, least bits a character.
CLASSES = {"digits": ("[0-9_/+-]+", 99.0), "hex": ("[0-9a-fA-F-]+", 3.0), "letters": ("[A-Za-z_/+-]+", 3.7),
           "base64": (".*", 3.75)}
ALLOWED = (
    "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUID
    r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}.*",            # dated names
    "(?i).*example.*",                                # documentation
    "([+/_-]*+[A-Z]*+[a-z]{2,}+)++[A-Z+/_-]*+",       # words run together, as in names of classes
)


BLOCK = 256  # spans that are handled together, so that a text's thousands of spans don't take quadratic time


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also if it is used for every element of an array."""
    return F.get(F.transform(F.array(value), body), 0)


def _blocks(spans: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements."""
    def cut(whole: Column) -> Column:
        last = F.floor((F.size(whole) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                           lambda n: F.slice(whole, n * BLOCK + 1, BLOCK))

    return _bound(spans, cut)


def _placed(parts: Column, at: Column) -> Column:
    """Spans of matches that follow each other from ``at`` on, each behind its ``gap``."""
    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")
    return F.aggregate(parts, F.struct(at.alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def _spans(text: Column, pattern: str, keep=None) -> Column:
    """Spans of a pattern's matches (``start``, ``end``, ``match``), leftmost first and
    not overlapping; ``keep`` drops failing matches afterwards."""
    def size(part: Column) -> Column:
        return F.char_length(part).cast("long")

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        size(gap).alias("gap"), size(match).alias("size"), match.alias("match")))
    parts = F.filter(parts, lambda p: p["match"].isNotNull())

    def whole(block: Column) -> Column:
        return F.struct(F.aggregate(block, F.lit(0).cast("long"), lambda n, p: n + p["gap"] + p["size"]).alias("size"),
                        F.lit(0).cast("long").alias("gap"), F.lit("").alias("match"))

    found = F.flatten(_bound(_blocks(parts), lambda blocks: F.zip_with(
        blocks, _placed(F.transform(blocks, whole), F.lit(0).cast("long")), lambda b, at: _placed(b, at["start"]))))
    return F.filter(found, keep) if keep else found


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of a string that
    is at least as long as the window; 0 for a shorter one."""
    letters = F.filter(F.split(string, ""), lambda c: c != "")
    kinds = F.array_distinct(letters)
    codes = _bound(kinds, lambda known: F.transform(letters, lambda c: (F.array_position(known, c) - 1).cast("int")))

    def weight(n: Column) -> Column:  # n log2 n, 0 for none
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def peak(codes: Column) -> Column:
        def slide(s: Column, new: Column) -> Column:
            old = F.when(s["i"] >= window, F.get(codes, s["i"] - window))
            coming, going = F.get(s["counts"], new), F.get(s["counts"], old)
            change = (F.when(old.isNull(), weight(coming + 1) - weight(coming)).when(old == new, 0.0)
                      .otherwise(weight(coming + 1) - weight(coming) + weight(going - 1) - weight(going)))
            counts = F.transform(s["counts"], lambda n, k: n + (k == new).cast("int")
                                 - F.coalesce((k == old).cast("int"), F.lit(0)))
            total = s["sum"] + change
            bits = F.log2(F.lit(float(window))) - total / window
            best = F.when(s["i"] >= window - 1, F.greatest(s["best"], bits)).otherwise(s["best"])
            return F.struct(counts.alias("counts"), (s["i"] + 1).alias("i"), total.alias("sum"), best.alias("best"))

        # the state is copied at each step, so it holds the counts only
        first = F.struct(F.array_repeat(F.lit(0), F.array_max(codes) + 1).alias("counts"), F.lit(0).alias("i"),
                         F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
        return F.aggregate(codes, first, slide, lambda s: s["best"])

    return F.coalesce(_bound(codes, peak), F.lit(0.0))


def _is_random(string: Column) -> Column:
    least = F.lit(99.0)
    for pattern, bits in reversed(CLASSES.values()):
        least = F.when(string.rlike(f"^({pattern})$"), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^({pattern})$")
    # pieces that share all but one character of a window; the first that is random decides
    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.char_length(string) - WINDOW, F.lit(0)), F.lit(PIECE)),
                         lambda n: F.substring(string, n + 1, F.lit(PIECE + WINDOW - 1)))
    return F.when(allowed, False).otherwise(_bound(least, lambda bits: F.when(bits < 99.0, F.exists(
        pieces, lambda piece: peak_entropy(piece) >= bits)).otherwise(False)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each row: ``id`` and ``spans``, an array of ``start``, ``rank``,
    ``kind`` and ``end`` ordered by start, then by rank.  ``kind`` is ``assign``, ``access``,
    ``hex`` (ranks 0 to 2) or ``entropy`` (3), of which none overlaps another kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"),
        _spans(text, ASSIGN, lambda m: F.char_length(F.regexp_extract(m["match"], ASSIGN, 2)) >= ASSIGN_LENGTH)
        .alias("assign"),
        _spans(text, ACCESS).alias("access"), _spans(text, HEX).alias("hex"),
        _spans(text, CANDIDATE).alias("candidates"))

    def ranked(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = found.select("id", "candidates", F.concat(
        ranked(F.col("assign"), 0, "assign"), ranked(F.col("access"), 1, "access"),
        ranked(F.col("hex"), 2, "hex")).alias("known"))

    def meets(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    ranges = F.transform(_blocks(F.col("known")), lambda b: F.struct(
        F.array_min(F.transform(b, lambda k: k["start"])).alias("start"),
        F.array_max(F.transform(b, lambda k: k["end"])).alias("end"), b.alias("spans")))
    more = _bound(ranges, lambda blocks: F.filter("candidates", lambda m: ~F.exists(blocks, lambda b: F.coalesce(
        meets(b, m), F.lit(False)) & F.exists(b["spans"], lambda k: meets(k, m))) & _is_random(m["match"])))
    return known.select("id", F.array_sort(F.concat("known", ranked(more, 3, "entropy"))).alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts of the known forms, a hash of their spans, and all spans as text."""
    spans = find_secrets(docs)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(which: Column) -> Column:
        return F.array_join(F.transform(which, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["rank"] < 3)
    return spans.select(F.col("id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
