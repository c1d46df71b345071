"""Text quality by a sparse ensemble of readable rules.

Shallow trees are grown over statistics of the texts. Every path from a root to a node is a rule: a
conjunction of comparisons such as ``letters > 0.8 and repeated <= 0.1``. A logistic regression with a
lasso penalty gives most rules the weight zero. The few that are left are compiled into one Spark column
expression, so scoring a corpus needs no model object and no Python worker, and computes only the
statistics that the rules name.

* Null texts count as empty; empty and very long texts are scored like any other.
* Rows without a quality label teach nothing. Without labels, or with labels of one kind only, every
  score is the smoothed share of good examples.
* Repeated rows are scored alike. An empty table gives an empty result. Extra columns pass through.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm.storage import read_corpus_table, staged

#: At most this many labelled documents, chosen by a hash of their ids, are learned from.
EXAMPLES = 20_000
TREES = 30
DEPTH = 3
LASSO = 0.002
GOOD_FROM = 0.3

_NODE = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """What the rules can ask about a text, by name. Shares are 0 for texts without characters."""
    body = F.coalesce(text, F.lit(""))
    size = F.char_length(body)
    words = F.array_remove(F.split(body, r"\s+"), "")

    def share(of: str) -> Column:
        return F.char_length(F.regexp_replace(body, f"[^{of}]+", "")) / F.greatest(size, F.lit(1))

    return {
        "characters": size.cast("double"),
        "word_length": F.char_length(F.regexp_replace(body, r"\s+", "")) / F.greatest(F.size(words), F.lit(1)),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"\p{Nd}"),
        "marks": share(r".,;:!?"),
        "symbols": share(r"\p{S}\p{P}&&[^.,;:!?]"),
        "blanks": share(r"\s"),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of comparisons (statistic, "<=" or ">", bound), in a fixed order."""

    tests: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        """True where all comparisons hold; expects the statistics as columns."""
        tests = (F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in self.tests)
        return reduce(Column.__and__, tests)

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {bound:.4g}" for name, sign, bound in self.tests)


@dataclass
class RuleModel:
    """Weighted rules; the score is the logistic function of the summed weights of the rules that hold."""

    weights: dict[Rule, float]
    intercept: float

    def column(self) -> Column:
        """The score, from 0 to 1, as an expression over columns that hold the statistics."""
        held = (F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights.items())
        return 1 / (1 + F.exp(-reduce(Column.__add__, held, F.lit(self.intercept))))


def simplified(tests: list[tuple[str, str, float]]) -> Rule:
    """A path as a rule: of several bounds on one side of a statistic only the tightest is kept."""
    bounds: dict[tuple[str, str], float] = {}
    for name, sign, bound in tests:
        tightest = min if sign == "<=" else max
        bounds[name, sign] = tightest(bounds.get((name, sign), bound), bound)
    return Rule(tuple(sorted((name, sign, bound) for (name, sign), bound in bounds.items())))


def tree_paths(tree: str, names: list[str]) -> list[Rule]:
    """The rules of a tree in Spark's text form, one for every node below the root."""
    rules, path = [], []
    for line in tree.splitlines():
        node = _NODE.search(line)
        if node:
            depth = len(line) - len(line.lstrip())
            path = [(d, test) for d, test in path if d < depth]
            path.append((depth, (names[int(node[2])], node[3], float(node[4]))))
            rules.append(simplified([test for _, test in path]))
    return rules


def learn_rules(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, lasso: float = LASSO) -> RuleModel:
    """A rule model of ``labelled`` (text, good), where good is 1 or 0."""
    names = list(statistics(F.lit("")))
    known = labelled.where("good in (0, 1)").select("good", *(c.alias(n) for n, c in statistics(F.col("text")).items()))
    examples = staged(known.withColumn("label", F.col("good").cast("double")), "statistics")
    rows, good = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, rows):
        share = (good + 0.5) / (rows + 1)
        return RuleModel({}, math.log(share / (1 - share)))

    grown = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird")
    forest = grown.fit(examples.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree.toDebugString, names)}, key=str)
    held = array_to_vector(F.array(*(rule.column().cast("double") for rule in rules)))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=200).fit(
        staged(examples.select("label", held.alias("features")), "held_rules")
    )
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients, strict=True) if w}
    return RuleModel(weights, float(fitted.intercept))


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the column ``into``: how likely a text is good. A column of that name is replaced."""
    others = [c for c in docs.columns if c != into]
    # The row is packed into one column beside the statistics, so that no names clash.
    packed = docs.select(F.struct("*").alias("row"), *(c.alias(name) for name, c in statistics(F.col(text)).items()))
    return packed.select(*(F.col("row")[c].alias(c) for c in others), model.column().alias(into))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_job(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = read_corpus_table(spark, warehouse, "documents", "doc_id bigint, text string")
    labels = read_corpus_table(spark, warehouse, "labels", "doc_id bigint, quality int")
    known = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id")))
    sample = staged(known.orderBy(F.xxhash64("doc_id"), "quality").limit(EXAMPLES), "examples")
    examples = docs.join(F.broadcast(sample), "doc_id").select("text", F.col("quality").alias("good"))
    scored = score_quality(docs, learn_rules(examples))
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
