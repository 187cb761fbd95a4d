"""A text-quality classifier made of a few readable rules.

Shallow trees are grown on statistics of labelled texts.  Every path from a root
to a node is a conjunctive rule, such as "symbols per word above 0.4 and at least
60 words".  A logistic regression with a lasso penalty keeps the rules that matter
and gives them weights.  The model is then one Spark column expression, so texts
are scored where they are read.

Only the fit uses a sample: at most ``MAX_TRAINING_ROWS`` labelled rows, chosen by
a hash of their id.  With labels of one class only, or none, the score is constant.

Defined results for unusual rows: null, empty and blank texts have all statistics
0 and are scored like any other; rows repeated in the labels count as often as
they occur, labels that are null do not count; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.words import SPACE_RUN, let, split_words
from podium.session import materialize

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 10, 3
PENALTY = 0.002

STATISTICS = (
    "words",
    "mean_word_length",
    "distinct_words",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "stops",
    "repeated_lines",
)


def text_statistics(text: Column) -> Column:
    """An array of the ``STATISTICS`` of a text; all but the first are per word, letter or line."""
    body = F.coalesce(text, F.lit(""))

    def count(char_class: str) -> Column:
        return F.regexp_count(body, F.lit(char_class))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0)).cast("double")

    def over_words(w: Column) -> Column:
        n, letters = F.size(w), F.length(F.regexp_replace(body, SPACE_RUN, ""))
        lines = F.split(body, "\n")
        return F.array(
            n.cast("double"),
            share(letters, n),
            share(F.size(F.array_distinct(w)), n),
            share(count(r"[#*$%&|<>~^@{}\[\]\\]"), n),
            share(count("!"), n),
            share(count("[A-Z]"), letters),
            share(count("[0-9]"), letters),
            share(count("[.,;:?]"), n),
            share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
        )

    return let(split_words(body), over_words)


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctive rules: ((statistic, above, threshold), ...) with its weight."""

    intercept: float
    rules: tuple[tuple[tuple[tuple[int, bool, float], ...], float], ...] = ()

    def score(self, statistics: Column) -> Column:
        """The probability of good quality as a column expression."""
        terms = [F.when(holds(rule, statistics), weight).otherwise(0.0) for rule, weight in self.rules]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        text = lambda c: f"{STATISTICS[c[0]]} {'>' if c[1] else '<='} {c[2]:.4g}"
        ordered = sorted(self.rules, key=lambda r: -abs(r[1]))
        return [f"{weight:+.2f} if {' and '.join(map(text, rule))}" for rule, weight in ordered]


def holds(rule: tuple, statistics: Column) -> Column:
    """Whether all conditions of a rule hold."""
    tests = [F.get(statistics, F.lit(i)) > t if above else F.get(statistics, F.lit(i)) <= t for i, above, t in rule]
    return reduce(lambda a, b: a & b, tests)


def tree_rules(forest: str) -> list[tuple]:
    """Every path from a root to a node, read from the printed form of a forest."""
    rules, path = set(), []
    for line in forest.splitlines():
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(test[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(test[2]), test[3] == ">", float(test[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
        elif line.lstrip().startswith("Tree"):
            path = []
    return sorted(rules)


def fit(training: DataFrame) -> RuleModel:
    """Learns from rows with ``statistics`` (array) and ``label`` (0 or 1)."""
    counts = {int(label): n for label, n in training.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        return RuleModel(math.log((good + 1) / (bad + 1)))
    # Both classes weigh the same, so the rarer one shapes the rules as much as the other.
    weight = F.when(F.col("label") == 1, (good + bad) / (2 * good)).otherwise((good + bad) / (2 * bad))
    rows = training.select(
        F.col("label").cast("double").alias("label"),
        weight.alias("weight"),
        "statistics",
        array_to_vector("statistics").alias("features"),
    )
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, weightCol="weight", seed=1).fit(rows)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(good / bad))
    flags = F.array(*[holds(rule, F.col("statistics")).cast("double") for rule in rules])
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=PENALTY, weightCol="weight", standardization=False, maxIter=30
    ).fit(rows.select("label", "weight", array_to_vector(flags).alias("features")))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleModel(lasso.intercept, tuple((rule, w) for rule, w in weights if w))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleModel:
    """Fits a model to labelled documents (doc_id, quality) outside the held-out fifth."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # Twice the expected rows are allowed for, so the limit only guards against odd ids.
    share = min(1.0, max_rows / 2 / max(1, usable.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = usable.where(drawn).select("doc_id", F.col("quality").alias("label")).limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return fit(materialize(rows.select(text_statistics(F.col("text")).alias("statistics"), "label"), "training"))
