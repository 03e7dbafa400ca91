"""Document quality by an ensemble of readable rules.

Shallow trees are grown on simple statistics of the text. Every path from a
root is a conjunctive rule such as ``signs > 0.2 AND words <= 80``; a logistic
regression with an L1 penalty weighs the rules and drops most of them. What
remains is compiled into one Spark column expression, so scoring a corpus
needs no shuffle, no Python and no model server.

Rules for odd input: a NULL text counts as empty and gets a score like any
other; rows without a label are not learned from. With labels of one kind
only, every document scores that label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most this many labelled documents are learned from, chosen by a hash of
# the id. It bounds the broadcast that picks them out of the corpus.
MAX_LABELLED = 50_000

# Partitions of the labelled documents' statistics, a few megabytes at most.
# Trees are grown in many short jobs, which cost a task per partition.
LEARNING_PARTITIONS = 4

TREES = 24
TREE_DEPTH = 3
L1_PENALTY = 0.0005
LASSO_STEPS = 2000
SEED = 3


def statistics(text: Column) -> dict[str, Column]:
    """The statistics that rules are made of, over the whole text."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    some = F.greatest(chars, F.lit(1))
    words = F.split(text, "[ \n]+")
    return {
        "chars": chars.cast("double"),
        "words": F.size(words).cast("double"),
        "word_length": chars / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "signs": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")) / some,
        "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / some,
        "line_length": chars / (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1),
        "bars": (chars - F.length(F.replace(text, F.lit("|"), F.lit("")))) / some,
    }


@dataclass(frozen=True)
class Rule:
    """Conditions ``(statistic, "<=" or ">", bound)`` that must all hold, and their weight."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        """Whether the rule holds, over columns named after the statistics."""
        holds = F.lit(True)
        for name, sign, bound in self.conditions:
            holds &= F.col(name) <= bound if sign == "<=" else F.col(name) > bound
        return holds

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " AND ".join(f"{n} {s} {b:.4g}" for n, s, b in self.conditions)


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; the score is the probability of label 1."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self, docs: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """``docs`` with the column ``out`` between 0 and 1 added (replaced if there is one)."""
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != out]).alias("_row")
        # Made by a generator, the statistics are computed once a row. Plain columns would be copied into
        # every rule that names them once a filter on the score is pushed down.
        measures = F.struct(*[c.alias(name) for name, c in statistics(F.col(text)).items()])
        measured = docs.select(row, measures.alias("_measures")).select("_row", F.inline(F.array("_measures")))
        total = F.lit(self.intercept)
        for rule in self.rules:
            total += F.when(rule.column(), rule.weight).otherwise(0.0)
        return measured.select("_row", (1 / (1 + F.exp(-total))).alias("_score")).select("_row.*", F.col("_score").alias(out))


def _paths(node, names: list[str], conditions: tuple = ()) -> set[tuple]:
    """The conditions on the way to each node of a tree but its root."""
    found = {conditions} if conditions else set()
    if node.subtreeDepth():
        name, bound = names[node.split().featureIndex()], node.split().threshold()
        for sign, child in (("<=", node.leftChild()), (">", node.rightChild())):
            found |= _paths(child, names, (*conditions, (name, sign, bound)))
    return found


def lasso_logistic(holds: np.ndarray, labels: np.ndarray, penalty: float = L1_PENALTY) -> tuple[float, np.ndarray]:
    """Intercept and weights of least mean logistic loss plus ``penalty`` times the sum of the weights' sizes.

    Accelerated proximal gradient steps; the intercept is not penalised.
    """
    inputs = np.column_stack([np.ones(len(labels)), holds])
    step = 4 * len(labels) / np.linalg.eigvalsh(inputs.T @ inputs)[-1]
    shrink = np.full(inputs.shape[1], penalty * step)
    shrink[0] = 0
    weights = ahead = np.zeros(inputs.shape[1])
    pace = 1.0
    for _ in range(LASSO_STEPS):
        predicted = np.exp(-np.logaddexp(0, -(inputs @ ahead)))
        moved = ahead - step * (inputs.T @ (predicted - labels)) / len(labels)
        moved = np.sign(moved) * np.maximum(0, np.abs(moved) - shrink)
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        weights, pace = moved, next_pace
    return float(weights[0]), weights[1:]


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id", label: str = "quality",
        max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn rules from ``labels(id, label)`` and the texts of ``docs`` with these ids."""
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label).cast("double").alias("label"))
        .where("label IS NOT NULL AND _id IS NOT NULL")
        .orderBy(F.xxhash64("_id"), "_id", "label").limit(max_labelled)
    )
    known = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    names = list(statistics(F.lit("")))
    rows = known.select("label", *[c.alias(name) for name, c in statistics(F.col("_text")).items()])
    rows = rows.repartition(LEARNING_PARTITIONS).persist()
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        rows.unpersist()
        return QualityModel(-20.0 if share == 0.0 else 20.0, ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, maxBins=64, seed=SEED, featureSubsetStrategy="onethird")
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows)).trees
    found = sorted(set().union(*(_paths(tree._call_java("rootNode"), names) for tree in trees)))
    rules = [Rule(conditions) for conditions in found]
    # A bounded number of labelled rows, so their rules fit on the driver.
    held = rows.select("label", F.array(*[r.column() for r in rules]).alias("holds")).toArrow()
    rows.unpersist()
    holds = held["holds"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(rules))
    intercept, weights = lasso_logistic(holds, held["label"].to_numpy())
    return QualityModel(intercept, tuple(Rule(r.conditions, w) for r, w in zip(rules, weights.tolist()) if w))
