"""Text quality by a sparse ensemble of rules.

Statistics of each text are plain Spark columns.  A small random forest is grown
on labelled ones; each path from a root becomes a rule, a conjunction of limits on
statistics.  A lasso-penalised logistic model keeps few of the rules, and these are
compiled to one Spark expression, so that scoring runs no model code.

The model is fitted to a bounded sample (``SAMPLE``).  With labels of one kind only,
every score is that label's smoothed share.  Null and empty texts are scored like
any other, by statistics that are 0.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokestream.llm.labels import fold, training_labels
from spokestream.llm.tables import stored

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
SAMPLE = 16_000  # labelled documents that a model is fitted to
WORD = r"[^\x20\x09-\x0D]+"
Rule = tuple[tuple[str, str, float], ...]  # statistic, "<=" or ">", limit


def text_statistics(text: Column) -> dict[str, Column]:
    """Sizes and shares that describe a text's form, whatever its language."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n = F.greatest(F.size(words), F.lit(1))

    def each_word(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / n

    return {
        "words": F.size(words).cast("double"),
        "word_length": F.char_length(text) / n,
        "distinct": F.size(F.array_distinct(words)) / n,
        "symbols": each_word(r"[#$%&*+=<>^~@]"),
        "bars": each_word(r"\|"),
        "shouts": each_word("!"),
        "stops": each_word("[.,;:?]"),
        "capitals": each_word(r"\p{Lu}"),
        "digits": each_word("[0-9]"),
        "lines": each_word("\n"),
    }


def tree_rules(forest: str) -> list[Rule]:
    """The paths in a printed forest, from a root to every node below it."""
    rules: dict[Rule, None] = {}
    path: list[tuple[str, str, float]] = []
    for line in forest.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1]) - 4
            path = path[:depth] + [(found[2], found[3], float(found[4]))]
            rules[tuple(path)] = None
    return list(rules)


def holds(rule: Rule) -> Column:
    met = F.lit(True)
    for name, sign, limit in rule:
        met = met & (F.col(name) <= limit if sign == "<=" else F.col(name) > limit)
    return met


def fit_rules(known: DataFrame, names: list[str], trees: int = 16, depth: int = 3,
              penalty: float = 0.002) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from rows of statistics and ``label``."""
    seen = known.agg(F.count("label"), F.sum("label")).first()
    rows, ones = seen[0], seen[1] or 0
    if ones in (0, rows):
        return math.log((ones + 1) / (rows - ones + 1)), []
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.6").fit(
        vectors.select("features", F.col("label").cast("double")))
    rules = [tuple((names[int(i)], sign, limit) for i, sign, limit in r) for r in tree_rules(forest.toDebugString)]
    if not rules:
        return math.log((ones + 1) / (rows - ones + 1)), []
    marks = known.select(F.col("label").cast("double"),
                         *[holds(r).cast("double").alias(f"rule{k}") for k, r in enumerate(rules)])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        VectorAssembler(inputCols=marks.columns[1:], outputCol="features").transform(marks).select("features", "label"))
    return lasso.intercept, [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w]


def rule_score(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The ensemble as one expression over the statistics' columns."""
    total = F.lit(float(intercept))
    for rule, weight in rules:
        total = total + F.when(holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and decision for every document, learnt outside its held-out fold."""
    measures = text_statistics(F.col("text"))
    measured = stored(docs.select("doc_id", *[c.alias(k) for k, c in measures.items()]), "text-statistics")
    known = stored(measured.join(training_labels(labels, "quality", FOLDS, HELD_OUT, SAMPLE), "doc_id"),
                   "quality-sample")
    score = rule_score(*fit_rules(known, list(measures)))
    return measured.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                           score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
