"""A quality classifier made of readable rules that Spark evaluates as plain column expressions.

Every document is first reduced to a few statistics. A forest of shallow trees, fitted on the
labelled documents, proposes rules: the conditions on the way to each of its nodes. A logistic
regression with a lasso penalty gives every rule a weight and most rules none. The rules left
become one Spark expression over the statistics, so scoring needs no model at hand.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import id_and_text, text_bytes
from fleetpulse.llm.language import held_out
from fleetpulse.llm.quality import Text
from fleetpulse.session import new_work_folder

TREES, DEPTH = 16, 3
#: Strength of the lasso penalty: the higher, the fewer rules stay.
PENALTY = 0.002
DIGITS = b"0123456789"
SENTENCE_ENDS = b".!?"
#: How many words back a word counts as repeated.
MEMORY_WORDS = 100


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def _fresh_words(text: Text) -> float:
    """The share of words not among the hundred before them, which unlike a vocabulary's share is alike at every length."""
    order = np.argsort(text.word_numbers, kind="stable")
    same = text.word_numbers[order[1:]] == text.word_numbers[order[:-1]]
    return _share(text.n_words - int((same & (np.diff(order) <= MEMORY_WORDS)).sum()), text.n_words)


#: What the rules may ask about a text. An empty text has 0 everywhere.
STATISTICS: dict[str, Callable[[Text], float]] = {
    "n_words": lambda text: float(text.n_words),
    "word_length": lambda text: _share(text.word_chars, text.n_words),
    "symbols_per_word": lambda text: _share(text.n_symbols, text.n_words),
    "repeated_words": lambda text: _share(text.n_repeat_words, text.n_words),
    "repeated_lines": lambda text: _share(text.n_dup_lines, len(text.lines)),
    "fresh_words": _fresh_words,
    "top_word": lambda text: _share(text.most_frequent_word, text.n_words),
    "letters": lambda text: _share(text.n_letters, text.word_chars),
    "capitals": lambda text: _share(text.n_capitals, text.n_capitals + text.n_small_letters),
    "digits": lambda text: _share(len(text.data) - len(text.data.translate(None, DIGITS)), text.word_chars),
    "sentence_ends": lambda text: _share(len(text.data) - len(text.data.translate(None, SENTENCE_ENDS)), text.n_words),
    "words_per_line": lambda text: _share(text.n_words, len(text.lines)),
}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: [] for name in STATISTICS}
        for data in text_bytes(batch["text"]):
            text = Text(data)
            for name, statistic in STATISTICS.items():
                columns[name].append(statistic(text))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(column, pa.float64()) for column in columns.values())],
                                         ["doc_id", *columns])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and every one of ``STATISTICS`` for each row of ``docs``, from its whole text."""
    source = id_and_text(docs, id_col, text_col)
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} double" for name in STATISTICS)
    return source.mapInArrow(_measure, schema)


@dataclass(frozen=True, order=True)
class Rule:
    """Holds where every named statistic lies above its first bound and at or below its second."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        sides = [F.col(name) > low for name, low, _ in self.bounds if low > -math.inf]
        sides += [F.col(name) <= high for name, _, high in self.bounds if high < math.inf]
        return reduce(Column.__and__, sides)


@dataclass(frozen=True)
class Ensemble:
    """Weighted rules; ``base`` is the log odds of a good text where no rule holds."""

    base: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        """The probability of label 1 as an expression over the statistics."""
        votes = [F.when(rule.column(), weight).otherwise(0.0) for rule, weight in self.weights]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-reduce(Column.__add__, votes, F.lit(self.base))))


def tree_rules(forest: str, names: list[str]) -> list[Rule]:
    """The conditions on the way to every node of a printed forest, each distinct rule once."""
    rules, path = set(), []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", forest, re.M):
        depth = len(indent)
        path = [step for step in path if step[0] < depth] + [(depth, names[int(feature)], sign, float(threshold))]
        bounds = {}
        for _, name, side, value in path:
            low, high = bounds.get(name, (-math.inf, math.inf))
            bounds[name] = (max(low, value), high) if side == ">" else (low, min(high, value))
        rules.add(Rule(tuple(sorted((name, *limits) for name, limits in bounds.items()))))
    return sorted(rules)


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> Ensemble:
    """Fits an ensemble to rows of statistics with a ``label`` of 0 or 1.

    Both steps run on all rows, distributed. If only one label occurs, every text gets it; without
    any row every text gets 0.5.
    """
    mean = labelled.agg(F.avg("label")).first()[0]
    if mean is None or mean in (0, 1):
        return Ensemble(0.0 if mean is None else math.copysign(40.0, mean - 0.5))
    names = list(STATISTICS)
    rows = labelled.select("label", array_to_vector(F.array(*names)).alias("features"), *names)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    if not rules:
        return Ensemble(math.log(mean / (1 - mean)))
    held = F.array(*(rule.column().cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        rows.select("label", array_to_vector(held).alias("features")))
    return Ensemble(lasso.intercept, tuple((rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients) if weight))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Learns from labelled documents and scores all.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (a fifth of the ids, never learned
    from), ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on). ``labels``
    has ``id_col`` and a label of 0 or 1; rows with another or no label, or without a document, are
    ignored, and a document that has several rows there counts once with each. Null and empty texts
    are scored by their statistics, all 0. Rows with a null id are scored but never learned from. An
    empty table gives no rows. Other columns of both tables are not read.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "text-statistics")
    measured = text_statistics(docs, id_col, text_col)
    measured.write.parquet(folder)
    measured = spark.read.schema(measured.schema).parquet(folder)
    is_held_out = held_out(F.col("doc_id"), parts=5, part=0)
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
    labelled = measured.where(~is_held_out).join(known, "doc_id").drop("doc_id").persist()
    model = fit(labelled)
    labelled.unpersist()
    score = model.score()
    return measured.select("doc_id", is_held_out.alias("held_out"), score.alias("score"),
                           (score >= threshold).cast("int").alias("predicted"))
