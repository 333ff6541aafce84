"""Toxicity scores from weak supervision: many voters, a label model over them, a linear classifier.

Voters are word beginnings and patterns of style that labelled texts show to go with toxicity, in
any language.  The label model explains their votes by a hidden class: it estimates how often each
voter is right and which voters repeat each other, and gives each text a posterior.  The
classifier learns from the posteriors and scores whole texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.annotate import with_text_columns

SHORTEST, LONGEST = 4, 10
SKETCH = 9
FIRST_BIAS = -3.0
BY_CHANCE = 0.01  # voters expected to be found where words have nothing to do with toxicity
STYLES = (r"!{2,}", r"\?{2,}", r"[A-Z]{4,}", r"[#$%&*]{3,}", r"\b(\w+) \1 \1\b")
_BLANKS = str.maketrans("\t\n\x0b\f\r", "     ")


@lru_cache(maxsize=4)
def _automaton(beginnings: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, beginning in enumerate(beginnings):
        automaton.add_word(" " + beginning, number)
    automaton.make_automaton()
    return automaton


@dataclass(frozen=True)
class Voters:
    beginnings: tuple[str, ...]
    styles: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.beginnings) + len(self.styles)

    def votes(self, text: str | None) -> np.ndarray:
        """1 for each voter that says toxic, 0 where it abstains."""
        out = np.zeros(len(self))
        text = text or ""
        if self.beginnings:
            for _, number in _automaton(self.beginnings).iter(" " + text.lower().translate(_BLANKS)):
                out[number] = 1
        for number, style in enumerate(self.styles, len(self.beginnings)):
            out[number] = re.search(style, text) is not None
        return out


def copy_weights(texts: list[str]) -> np.ndarray:
    """One over the number of near copies that each text has among ``texts``, itself included.

    A text's smallest hashes of three-word runs stand for it; copies share most of them.
    """
    sketches = []
    for text in texts:
        words = text.lower().split()
        runs = map(" ".join, zip(words, words[1:], words[2:]))
        sketches.append(sorted({zlib.crc32(run.encode("utf-8", "surrogatepass")) for run in runs} or {zlib.crc32(text.encode("utf-8", "surrogatepass"))})[:SKETCH])
    times = Counter(h for sketch in sketches for h in sketch)
    return np.array([1 / np.median([times[h] for h in sketch]) for sketch in sketches])


def _surprise(inside: float, total: float, share: float) -> float:
    """How unlikely it is that chance puts ``inside`` of ``total`` texts among the toxic ones, as a logarithm."""
    rate = min(inside / total, 1 - 1e-9)
    return total * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share))) if rate > max(0.9, (1 + share) / 2) else 0.0


def _lengthened(start: str, words: Counter) -> str:
    """``start`` with all letters that nine in ten of ``words`` go on with, so that it fits fewer harmless words."""
    while True:
        longer, times = Counter(), words.total()
        for word, n in words.items():
            longer[word[: len(start) + 1]] += n
        best, n = longer.most_common(1)[0]
        if n < 0.9 * times or best == start:
            return start
        start = best


def find_voters(texts: list[str], toxic: np.ndarray, most: int = 256) -> Voters:
    """Word beginnings and styles that go with toxic texts far more than chance explains, at most ``most`` beginnings.

    Near copies count as one text, or every word of a copied toxic text would look toxic.  Short
    beginnings come first; a longer one is looked at only where the shorter tells too little.
    """
    words, weights = [set(t.lower().split()) for t in texts], copy_weights(texts)
    share = weights @ toxic / max(weights.sum(), 1)
    if not 0 < share < 1:
        return Voters((), ())
    found, unclear = {}, None
    for length in range(SHORTEST, LONGEST + 1):
        inside, total = Counter(), Counter()
        for own, bad, weight in zip(words, toxic, weights):
            for start in {w[:length] for w in own if len(w) >= length and (unclear is None or w[: length - 1] in unclear)}:
                total[start] += weight
                inside[start] += weight * bad
        needed = np.log(len(total) + 1) - np.log(BY_CHANCE)
        unclear = set()
        for start, hits in inside.items():
            surprise = _surprise(hits, total[start], share)
            if surprise > needed:
                found[start] = surprise
            elif hits >= 3:
                unclear.add(start)
    inside = {start: Counter() for start in found}
    for own, bad, weight in zip(words, toxic, weights):
        for word in own if bad else ():
            for start in {word[:n] for n in range(SHORTEST, LONGEST + 1)} & inside.keys():
                inside[start][word] += weight
    found = {_lengthened(start, inside[start]): surprise for start, surprise in found.items()}
    styles = []
    for style in STYLES:
        marked = weights * [re.search(style, t) is not None for t in texts]
        if marked.any() and _surprise(marked @ toxic, marked.sum(), share) > -np.log(BY_CHANCE):
            styles.append(style)
    return Voters(tuple(sorted(sorted(found, key=found.get, reverse=True)[:most])), tuple(styles))


def label_model(votes: np.ndarray, known: np.ndarray, share: float, weights: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each row, and each voter's accuracy: how likely a text is toxic if it votes.

    Expectation-maximisation over a hidden class.  A voter starts from its ``known`` accuracy and is
    judged by what the others say where they vote too, so one that stands alone, as the only one
    of its language, keeps its own.  An abstention says nothing, as most voters miss most toxic
    texts.  Voters that agree more than the class explains share their evidence.  Rows without
    votes get what is left of ``share``, the part of all texts that is toxic.
    """
    rest = np.log(share / (1 - share))
    accuracy = np.clip(known, share, 0.99)
    independent = np.ones(len(known))
    voted, measured = votes.any(1), weights @ votes + 1
    for _ in range(rounds):
        evidence = votes * (np.log(accuracy / (1 - accuracy)) - rest)
        odds = rest + evidence @ independent
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        missed = max(share * weights.sum() - weights[voted] @ posterior[voted], 0) / max(weights[~voted].sum(), 1)
        posterior[~voted] = min(missed, share)
        others = 1 / (1 + np.exp(-np.clip(rest + evidence.sum(1)[:, None] - evidence, -30, 30)))
        judged = votes * weights[:, None] * (votes.sum(1) > 1)[:, None]
        accuracy = np.clip((measured * known + (judged * others).sum(0)) / (measured + judged.sum(0)), share, 0.99)
        usual = [(p @ votes) / max(p.sum(), 1) for p in (posterior, 1 - posterior)]
        apart = votes - posterior[:, None] * usual[0] - (1 - posterior)[:, None] * usual[1]
        spread = np.sqrt((apart**2).mean(0)) + 1e-6
        repeats = np.clip((apart.T @ apart) / len(apart) / np.outer(spread, spread), 0, 1)
        independent = 1 / np.where(repeats > 0.5, repeats, 0).sum(0).clip(1)
    return posterior, accuracy


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        votes = np.array([self.voters.votes(t) for t in texts]).reshape(len(texts), len(self.weights))
        return 1 / (1 + np.exp(-(votes @ self.weights + self.bias)))


def train_classifier(votes: np.ndarray, posterior: np.ndarray, start: np.ndarray, steps: int = 400, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, drawn towards ``start``: what each vote says on its own."""
    weights, bias = start.copy(), FIRST_BIAS
    scale = votes.mean(0) + 1e-3
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(votes @ weights + bias))) - posterior
        weights -= (votes.T @ error / len(votes) + decay * (weights - start)) / scale
        bias -= 2 * error.mean()
    return weights, float(bias)


def fit(sample: DataFrame) -> ToxicityModel:
    """A model from a bounded table (label, text) of texts that are toxic (true) or not.

    Labels only help to find voters and tell their first accuracy.  Without toxic texts every
    text gets a score near 0.
    """
    rows = sorted((r["text"] or "", r["label"]) for r in sample.select("label", "text").collect())
    texts, toxic = [text for text, _ in rows], np.array([label for _, label in rows], float)
    voters = find_voters(texts, toxic)
    if not len(voters):
        return ToxicityModel(voters, np.zeros(0), -30.0)
    votes, weights = np.array([voters.votes(t) for t in texts]), copy_weights(texts)
    share = weights @ toxic / weights.sum()
    known = (weights * toxic @ votes + 0.5) / (weights @ votes + 1)
    posterior, accuracy = label_model(votes, known, share, weights)
    return ToxicityModel(voters, *train_classifier(votes, posterior, np.log(accuracy / (1 - accuracy)) - FIRST_BIAS))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with toxicity (0 to 1) of the whole text; null and empty texts get the score of a text without votes."""

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(texts.to_pylist()), pa.float64())]

    return with_text_columns(docs, text_col, "toxicity double", make)
