"""A quality classifier made of rules: tree paths with sparse logistic weights.

A forest of shallow trees is fitted on a bounded sample of labelled documents, described by a
few statistics of their text. Every path from a root to a node is a rule, a conjunction of
comparisons. A logistic regression with an L1 penalty weighs the rules and drops most of them.
The rest become one Spark column expression, so scoring is a single pass without Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, written

#: Labelled documents that a fit reads at most, give or take chance.
SAMPLE_ROWS = 10_000


#: The statistics that rules compare.
STATISTICS = ("words", "word_length", "distinct_words", "distinct_sentences", "symbols",
              "capitals", "digits")


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS``, splitting the text once; an empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(text.alias("text"), F.split(F.trim(text), r"\s+").alias("words"),
                     F.split(text, r"[.\n]+\s*").alias("sentences"))

    def describe(part: Column) -> Column:
        chars = F.greatest(F.length(part["text"]), F.lit(1)).cast("double")
        count = F.size(part["words"]).cast("double")

        def share(pattern: str) -> Column:
            return F.regexp_count(part["text"], F.lit(pattern)) / chars

        values = (
            count,
            chars / count,
            F.size(F.array_distinct(part["words"])) / count,
            F.size(F.array_distinct(part["sentences"])) / F.size(part["sentences"]),
            share(r"[^\p{L}\p{N}\s.,;:'()-]"),
            share(r"[A-Z]"),
            share(r"[0-9]"),
        )
        return F.struct(*[v.alias(name) for name, v in zip(STATISTICS, values)])

    return let(parts, describe)


#: A rule holds if each (statistic, whether above, bound) does.
Rule = tuple[tuple[str, bool, float], ...]


def _holds(rule: Rule, stats: Column) -> Column:
    tests = [stats[name] > bound if above else stats[name] <= bound for name, above, bound in rule]
    return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules over the statistics of ``text_statistics``."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a document with this text is good.

        The statistics are bound once, so a filter on the score does not repeat them per rule.
        """
        def total(stats: Column) -> Column:
            return sum((F.when(_holds(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
                        for rule, weight in self.weights.items()), F.lit(self.intercept))

        return 1 / (1 + F.exp(-let(text_statistics(text), total)))


def _paths(node, names: tuple[str, ...], held: Rule = ()):
    """Every conjunction from below a tree's root."""
    if held:
        yield tuple(sorted(held))
    if node.subtreeDepth() > 0:
        split = node.split()
        name, bound = names[split.featureIndex()], float(split.threshold())
        yield from _paths(node.leftChild(), names, (*held, (name, False, bound)))
        yield from _paths(node.rightChild(), names, (*held, (name, True, bound)))


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality",
              sample_rows: int = SAMPLE_ROWS, trees: int = 12, depth: int = 3,
              penalty: float = 0.002) -> RuleModel:
    """Fit on documents with a 0/1 ``labels.label``.

    At most about ``sample_rows`` of them are read, chosen by a hash of doc_id. Null labels and
    ids are left out; an id with several labels takes the larger. Without both classes the model
    has no rules and scores all alike: near 0, near 1, or 0.5 if there are no labels.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy(
        "doc_id").agg(F.max(label).cast("double").alias("__label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = written(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1e6),
                     "labels")
    table = written(docs.select("doc_id", "text").join(chosen, "doc_id").select(
        "__label", text_statistics(F.col("text")).alias("stats")), "labelled")
    n, good = table.agg(F.count("*"), F.sum("__label")).first()
    if not n or good in (0, n):
        rate = good / n if n else 0.5
        return RuleModel({0: -10.0, 1: 10.0}.get(rate, 0.0), {})
    table = table.coalesce(4)
    described = table.select("__label", array_to_vector(F.array(
        *[F.col(f"stats.{name}").cast("double") for name in STATISTICS])).alias("x"))
    forest = RandomForestClassifier(featuresCol="x", labelCol="__label", numTrees=trees,
                                    maxDepth=depth, seed=17).fit(described)
    rules = sorted({rule for tree in forest.trees
                    for rule in _paths(tree._call_java("rootNode"), STATISTICS)})
    held = table.select("__label", array_to_vector(F.array(*[
        _holds(r, F.col("stats")).cast("double") for r in rules])).alias("x")).cache()
    model = LogisticRegression(featuresCol="x", labelCol="__label", regParam=penalty,
                               elasticNetParam=1.0, maxIter=25, standardization=False).fit(held)
    held.unpersist()
    weights = {r: float(w) for r, w in zip(rules, model.coefficients) if w}
    return RuleModel(float(model.intercept), weights)
