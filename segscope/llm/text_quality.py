"""Quality scores of texts: n-gram indicators scaled by class log-count ratios, and a linear hinge-loss model.

Counting runs on Spark over a sample of labelled texts.  The driver gets the ratios of n-grams
that several texts hold and the sample's rows of n-gram numbers, and fits the linear model by
dual coordinate descent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.annotate import with_text_columns

LETTERS = re.compile(r"[^\W\d_A-Z]+")
CAPITALS = re.compile(r"[A-Z]+")
DIGITS = re.compile(r"\d+")
BIAS = 1.0


def ngrams(text: str | None) -> set[str]:
    """Words and word pairs of a whole text, and runs of one to three word forms.

    A word's form has ``a`` for letters, ``A`` for capitals, ``0`` for digits, and its marks; a
    word equal to the one before has the form ``=``.  So habits of layout count in any language.
    """
    text = text or ""
    words = text.lower().split()
    forms = DIGITS.sub("0", LETTERS.sub("a", CAPITALS.sub("A", text))).split()
    forms[1:] = ["=" if word == last else form for form, word, last in zip(forms[1:], words[1:], words)]
    found = set(words)
    found.update(map("\t".join, zip(words, words[1:])))
    found.update(map("\n%s".__mod__, forms))
    found.update(map("\n%s\t%s".__mod__, zip(forms, forms[1:])))
    found.update(map("\n%s\t%s\t%s".__mod__, zip(forms, forms[1:], forms[2:])))
    return found


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 40, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise half their squared length plus ``cost`` times the hinge losses.

    ``rows`` hold the numbers of the n-grams that are in each text; an indicator's value is its
    ratio, and rows are scaled to length 1.  Each step solves the dual for one row exactly.
    """
    values = [ratios[r] for r in rows]
    values = [v / max(np.sqrt(v @ v), 1e-9) for v in values]
    norms = np.array([v @ v for v in values]) + BIAS**2
    sign = np.where(good, 1.0, -1.0)
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        largest = 0.0
        for n in draw.permutation(len(rows)):
            slope = sign[n] * (weights[rows[n]] @ values[n] + bias * BIAS) - 1
            new = min(max(alpha[n] - slope / norms[n], 0.0), cost)
            step = new - alpha[n]
            if step:
                weights[rows[n]] += step * sign[n] * values[n]
                bias += step * sign[n] * BIAS
                alpha[n] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, bias * BIAS


@dataclass(frozen=True)
class QualityModel:
    """The number of each known n-gram, its ratio, and the linear model over scaled indicators."""

    numbers: dict[str, int]
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def rows(self, texts: list[str | None]) -> list[np.ndarray]:
        known = self.numbers.keys()
        return [np.array(sorted(self.numbers[g] for g in known & ngrams(t)), np.int32) for t in texts]

    def score(self, texts: list[str | None]) -> np.ndarray:
        out = np.full(len(texts), self.bias)
        for n, row in enumerate(self.rows(texts)):
            values = self.ratios[row]
            out[n] += self.weights[row] @ values / max(np.sqrt(values @ values), 1e-9)
        return 1 / (1 + np.exp(-out))


def _log_count_ratios(sample: DataFrame, fewest_texts: int) -> tuple[dict[str, int], np.ndarray]:
    """Numbers and ratios of the n-grams that at least ``fewest_texts`` texts hold, counted on Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for good, text in zip(batch.column(0), batch.column(1)):
                found = pa.array(list(ngrams(text.as_py())), pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array([good.as_py()] * len(found), pa.bool_())], ["ngram", "good"])

    counts = (
        sample.select("label", "text").mapInArrow(run, "ngram string, good boolean")
        .groupBy("ngram").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .where(F.col("good") + F.col("bad") >= fewest_texts)
        .orderBy("ngram").collect()
    )
    good, bad = (np.array([c[k] for c in counts], float) + 1 for k in (1, 2))
    return {c[0]: n for n, c in enumerate(counts)}, np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit(sample: DataFrame, fewest_texts: int = 5) -> QualityModel:
    """A model from a bounded table (label, text) of texts that are good (true) or not.

    Without texts of both kinds every text gets the same score: 0 if all are bad, else 1.
    """
    kinds = [r[0] for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return QualityModel({}, np.zeros(0), np.zeros(0), -30.0 if kinds == [False] else 30.0)
    numbers, ratios = _log_count_ratios(sample, fewest_texts)
    blank = QualityModel(numbers, ratios, np.zeros(len(ratios)), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blank.rows(batch.column(1).to_pylist()), pa.list_(pa.int32()))], ["label", "row"])

    rows = sample.select("label", "text").mapInArrow(run, "label boolean, row array<int>").toArrow()
    found = sorted(zip(rows["row"].to_pylist(), rows["label"].to_pylist()))  # partitions come in any order
    weights, bias = fit_hinge([np.array(r, np.int32) for r, _ in found], np.array([g for _, g in found]), ratios)
    return QualityModel(numbers, ratios, weights, bias)


def score(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with text_quality (0 to 1, higher is better) of the whole text; null and empty texts get the model's bias."""

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(texts.to_pylist()), pa.float64())]

    return with_text_columns(docs, text_col, "text_quality double", make)
