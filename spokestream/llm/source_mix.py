"""Sampling a corpus so that its sources, languages and topics get given shares.

Iterative proportional fitting: tokens are summed to one cell for each
combination of the three, and each round scales the cells' weights so that the
shares of sources, then languages, then topics are met.  Documents are then drawn
with a probability in proportion to their cell's weight, at most 1.  The factor is set
so that a given part of the corpus' tokens is kept: rare values weigh most, and their
cells are kept whole without thinning out the others.  The draw is a hash of id and
text, so it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestream.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
SIDES = ("source", "lang", "topic")
# Targets are the present shares to this power: 1 keeps them, 0 makes all equal.
FLATTEN = 0.9
# Part of all tokens to keep.  More leaves less room to shift the shares: cells kept whole can't grow.
KEEP = 0.7
TOLERANCE = 0.001
MAX_ROUNDS = 30

# A text's topic is the first whose pattern it holds, else prose.
TOPICS = {"legal": r"(?i)licen[sc]ed? |copyright", "table": r" \| ", "contact": r"[\w.]@\w|https?://",
          "numbers": r"[0-9]{4}"}


def text_topic(text: Column) -> Column:
    topic = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def rake(cells: DataFrame, flatten: float = FLATTEN, targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Weights for cells of ``source``, ``lang``, ``topic`` and ``tokens``.

    ``targets`` gives shares by side and value; a side without any gets its present
    shares to the power ``flatten``.  A value without a target gets none, and a null value
    is a value of its own.  Adds ``weight``, 1 for the heaviest cell."""
    total = Window.partitionBy(F.lit(1))
    fitted = cells.withColumn("weight", F.lit(1.0))
    for side in SIDES:
        own = Window.partitionBy(side)
        given = (targets or {}).get(side)
        if given is None:
            share = F.pow(F.sum("tokens").over(own) / F.sum("tokens").over(total), F.lit(flatten))
        else:
            share = F.coalesce(F.create_map(*[F.lit(x) for kv in given.items() for x in kv])[F.col(side)], F.lit(0.0))
        part = F.col("want") * F.col("tokens") / F.sum("tokens").over(own)
        fitted = (fitted.withColumn("want", share)
                  .withColumn(f"{side}_share", F.col("want") / F.sum(part).over(total)).drop("want"))
    fitted = stored(fitted, "mix-cells")
    for _ in range(MAX_ROUNDS):
        off = F.lit(0.0)
        for side in SIDES:
            mass = F.col("tokens") * F.col("weight")
            now = F.sum(mass).over(Window.partitionBy(side)) / F.sum(mass).over(total)
            fitted = (fitted.withColumn("scale", F.when(now > 0, F.col(f"{side}_share") / now).otherwise(0.0))
                      .withColumn("weight", F.col("weight") * F.col("scale")))
            off = F.greatest(off, F.abs(F.col("scale") - 1))
            fitted = fitted.withColumn("off", off if side == SIDES[0] else F.greatest("off", F.abs(F.col("scale") - 1)))
        fitted = stored(fitted, "mix-cells")
        if (fitted.where("weight > 0").agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return fitted.select(*SIDES, "tokens", (F.col("weight") / F.max("weight").over(total)).alias("weight"))


def keep_tokens(cells: DataFrame, keep: float = KEEP) -> DataFrame:
    """Adds ``probability``, min(1, c * ``weight``), to cells of ``tokens`` and ``weight``.

    c is such that ``keep`` of all tokens are expected to stay, or all that have a weight
    if those are fewer.  With the k heaviest cells whole, the others need
    c = (wanted tokens - tokens of the k) / (tokens * weight of the others); no k asks for more
    than the right one, so c is the highest of these."""
    total, lightest = Window.partitionBy(F.lit(1)), Window.partitionBy(F.lit(1)).orderBy("weight").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    others = F.sum(F.col("tokens") * F.col("weight")).over(lightest)
    missing = F.sum("tokens").over(lightest) - (1 - keep) * F.sum("tokens").over(total)
    return (cells.withColumn("c", F.when(others > 0, missing / others))
            .withColumn("probability", F.least(F.lit(1.0), F.col("weight") * F.max("c").over(total))).drop("c"))


def mix_probabilities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: float = KEEP,
                      **how) -> DataFrame:
    """For each row its cell and draw, with the row itself in ``row``; ``how`` goes to ``rake``.

    Adds ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``drawn``.  A text
    without words counts one token, so that it can be drawn."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), F.col("source"), F.col("lang"), text_topic(text).alias("topic"),
        F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1)).cast("long").alias("tokens"),
        (F.pmod(F.xxhash64(F.col(id_col), text), F.lit(2 ** 40)) / 2.0 ** 40).alias("chance"))
    cells = rows.groupBy(*SIDES).agg(F.sum("tokens").alias("tokens"))
    weights = keep_tokens(rake(cells, **how), keep).select(*[F.col(s).alias(f"cell_{s}") for s in SIDES], "probability")
    same = [F.col(s).eqNullSafe(F.col(f"cell_{s}")) for s in SIDES]
    return (rows.join(stored(weights, "mix-weights"), same, "left")
            .select("row", *SIDES, "tokens", "probability", (F.col("chance") < F.col("probability")).alias("drawn")))


def document_draws(docs: DataFrame) -> DataFrame:
    """Each document's cell, probability and draw."""
    return mix_probabilities(docs).select("row.doc_id", *SIDES, "tokens", "probability", "drawn")
