"""Score text quality with a sparse ensemble of readable rules.

Trees grown on text statistics give conjunctive rules such as
"unique_words <= 0.3 and symbols > 0.1".  A lasso logistic regression keeps
the few rules that matter.  The result is one Spark column expression over
the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockbook.llm.chunks import column
from stockbook.llm.hashing import flat, words_of
from stockbook.llm.shared import stored

#: Shares are of the text's bytes, except where words are named.
STATISTICS = ("log_bytes", "word_length", "unique_words", "repeated_neighbours", "upper", "digits", "symbols", "bars", "stops", "breaks", "beyond_ascii", "short_words", "long_words")
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"!#$%&*+/<=>?@\\^_`{}~",
    "bars": b"|",
    "stops": b".,;:",
    "breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
MOST_LABELS = 20_000
STEP = re.compile(r"\(feature (\d+) (<=|>) ([-\d.Ee]+)\)")


def _measured(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    data, offsets = flat(texts)
    found = words_of(texts)
    sizes, words = np.diff(offsets), np.diff(found.offsets)
    of = np.repeat(np.arange(len(sizes)), words)
    lengths = found.ends - found.starts

    def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ends])

    order = np.lexsort((found.hashes, of))
    new = np.ones(len(of), dtype=bool)
    new[1:] = (np.diff(found.hashes[order]) != 0) | (np.diff(of[order]) != 0)
    again = np.zeros(len(of), dtype=bool)
    again[1:] = (np.diff(found.hashes) == 0) & (np.diff(of) == 0)
    n, w = np.maximum(sizes, 1), np.maximum(words, 1)
    columns = {
        "log_bytes": np.log1p(sizes),
        "word_length": per_text(lengths, found.offsets) / w,
        "unique_words": np.bincount(of[order][new], minlength=len(sizes)) / w,
        "repeated_neighbours": per_text(again, found.offsets) / w,
        "short_words": per_text(lengths <= 2, found.offsets) / w,
        "long_words": per_text(lengths >= 15, found.offsets) / w,
    }
    for name, held in CLASSES.items():
        table = np.zeros(256, dtype=bool)
        table[list(held)] = True
        columns[name] = per_text(table[data], offsets) / n
    return np.stack([columns[s] for s in STATISTICS], axis=1)


def with_statistics(docs: DataFrame, text_col: str = "text", name: str = "statistics") -> DataFrame:
    """Append an array of text statistics, in the order of STATISTICS; null texts count as empty.

    A column of the same name is replaced.
    """
    docs = docs.drop(name)
    schema = docs.withColumn(name, F.array(F.lit(0.0))).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(batch.num_rows * (1 << 20) / max(1, batch[text_col].nbytes)))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                values = _measured(column(pa.table([part[text_col]], [text_col]), text_col))
                ends = pa.array(np.arange(len(values) + 1) * len(STATISTICS), pa.int32())
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], names=[*part.schema.names, name])

    return docs.mapInArrow(measure, schema)


class Rule(NamedTuple):
    """Conditions that hold together: (statistic, whether at most, bound)."""

    conditions: tuple[tuple[int, bool, float], ...]

    def column(self, statistics: str) -> Column:
        held = F.lit(True)
        for i, at_most, bound in self.conditions:
            value = F.col(statistics)[i]
            held = held & (value <= bound if at_most else value > bound)
        return held.cast("double")


class RuleEnsemble(NamedTuple):
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str = "statistics") -> Column:
        """The probability of label 1 as a column over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + weight * rule.column(statistics)
        return 1 / (1 + F.exp(-total))


def tree_rules(forest: str) -> list[Rule]:
    """Every path from a root to an inner or leaf node of the trees, as a rule without repeated conditions."""
    rules, path = {}, []
    for line in forest.splitlines():
        found = STEP.search(line)
        if not found:
            continue
        depth = len(line) - len(line.lstrip())
        path = [(d, c) for d, c in path if d < depth] + [(depth, (int(found[1]), found[2] == "<=", float(found[3])))]
        rules[Rule(tuple(sorted({c for _, c in path})))] = None
    return list(rules)


def fit_rules(labelled: DataFrame, label_col: str, statistics: str = "statistics", most_labels: int = MOST_LABELS, penalty: float = 0.002) -> RuleEnsemble:
    """Fit the ensemble on at most `most_labels` rows, picked by a hash of their statistics and label.

    Rows without a label are ignored.  If only one label (or none) occurs,
    the score is the same for every text: that label, or one half.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(label_col).cast("double").alias("label"), F.col(statistics).alias("s"))
    sample = stored(rows.orderBy(F.xxhash64("s", "label")).limit(most_labels))
    low, high = sample.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return RuleEnsemble({None: 0.0, 0.0: -20.0, 1.0: 20.0}[low], ())
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=20, maxDepth=3, seed=7).fit(sample.select("label", array_to_vector("s").alias("x")))
    rules = tree_rules(forest.toDebugString)
    held = sample.select("label", array_to_vector(F.array(*(r.column("s") for r in rules))).alias("x"))
    lasso = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weights = [(r, float(w)) for r, w in zip(rules, lasso.coefficients, strict=True) if w]
    return RuleEnsemble(float(lasso.intercept), tuple(weights))
