"""Language of a text from a small convolutional network over its bytes, trained in numpy.

Windows of fixed length go through filters of several widths; each filter's largest response
within a window feeds a softmax over languages.  A filter holds one weight per byte value and
place, so applying it is a table lookup.  A text's prediction averages over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.annotate import with_text_columns

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
WINDOWS_AT_ONCE = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows padded with zero bytes: (windows, text of each window, bytes in it)."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    padded = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    owner = np.repeat(np.arange(len(texts)), counts)
    sizes = np.full(len(owner), WINDOW)
    ends = np.cumsum(counts)[counts > 0] - 1
    sizes[ends] = [len(t) - (int(n) - 1) * WINDOW for t, n in zip(texts, counts) if n]
    return _LOWER[np.frombuffer(padded, np.uint8)].reshape(-1, WINDOW), owner, sizes


@dataclass
class ByteConvNet:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (place, byte, filter)
    bias: np.ndarray
    output: np.ndarray  # (filters of all widths, language)
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's largest response in each window and, for training, where it was."""
        x = np.ascontiguousarray(windows.T).astype(np.intp)  # places first: sums and maxima run over whole rows
        best, where = [], []
        for weights in self.filters:
            size = len(x) - len(weights) + 1
            total = np.take(weights[0], x[:size], axis=0)
            for place in range(1, len(weights)):
                total += np.take(weights[place], x[place : place + size], axis=0)
            best.append(total.max(0))
            if places:
                where.append(total.argmax(0))
        return np.concatenate(best, 1) + self.bias, np.concatenate(where, 1) if places else None

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            hidden = np.maximum(self.responses(windows[start : start + WINDOWS_AT_ONCE])[0], 0)
            out.append(_softmax(hidden @ self.output + self.output_bias))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability, over all windows by their length."""
        windows, owner, sizes = windows_of(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        np.add.at(sums, owner, self.probabilities(windows) * sizes[:, None])
        sums /= np.maximum(sums.sum(1, keepdims=True), 1e-12)
        return [self.languages[k] for k in sums.argmax(1)], sums.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, target: np.ndarray, languages: list[str], steps: int = 1500, batch: int = 64, rate: float = 0.02, seed: int = 3) -> ByteConvNet:
    """Minimises the cross-entropy of windows by Adam; only the place of a filter's largest response learns."""
    draw = np.random.default_rng(seed)
    count = FILTERS * len(WIDTHS)
    net = ByteConvNet(
        languages,
        [draw.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros(count, np.float32), draw.normal(0, 0.3, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    weights = [*net.filters, net.bias, net.output, net.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(windows), batch)
        x = windows[chosen]
        best, where = net.responses(x, places=True)
        hidden = np.maximum(best, 0)
        error = _softmax(hidden @ net.output + net.output_bias)
        error[np.arange(batch), target[chosen]] -= 1
        error /= batch
        back = (error @ net.output.T) * (best > 0)
        gradients = []
        for k, width in enumerate(WIDTHS):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.zeros_like(net.filters[k])
            for place in range(width):
                seen = np.take_along_axis(x, where[:, part] + place, 1)
                np.add.at(gradient[place], (seen, np.arange(FILTERS)[None]), back[:, part])
            gradients.append(gradient)
        gradients += [back.sum(0), hidden.T @ error, error.sum(0)]
        pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for w, g, a, b in zip(weights, gradients, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            w -= pace * a / (np.sqrt(b) + 1e-8)
    return net


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 600, windows_per_text: int = 4) -> ByteConvNet | None:
    """A network fitted on about ``per_language`` distinct texts of each language, all languages covered.

    Texts are chosen by a hash of the text, and from each the windows at hashed places, so the
    sample on the driver stays bounded.  Rows without text or language don't count; None if none is left.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & (F.trim(text_col) != "")).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )
    rows = rows.withColumn("key", F.xxhash64("text"))
    counts = {r[0]: r[1] for r in rows.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == name, F.lit(min(1.0, per_language / n))) for name, n in counts.items()))
    draw = F.pmod("key", F.lit(1_000_003)) / 1_000_003
    places = [F.pmod(F.xxhash64("text", F.lit(n)), F.greatest(F.char_length("text") - WINDOW // 2, F.lit(1))) for n in range(windows_per_text)]
    pieces = F.array(*(F.substring("text", (p + 1).cast("int"), F.lit(WINDOW)) for p in places))
    drawn = rows.where(draw < share).select("lang", "key", pieces.alias("pieces")).dropDuplicates(["lang", "key"])
    sample = sorted(drawn.collect(), key=lambda r: (r["key"], r["lang"]))
    languages = sorted({r["lang"] for r in sample})
    texts, target = [], []
    for r in sample:
        for n, piece in enumerate(r["pieces"]):
            # Every other window is cut short: short texts must be told apart too.
            texts.append(piece.encode()[: WINDOW if n % 2 else 24 + len(texts) * 37 % 150])
            target.append(languages.index(r["lang"]))
    return train(windows_of(texts)[0], np.array(target), languages)


def identify(docs: DataFrame, net: ByteConvNet | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1), from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if
    there was nothing to learn from.  All rows and columns stay; nothing is shuffled.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        known = [t.as_py() or "" for t in texts]
        names, scores = net.predict([t.encode() for t in known]) if net else ([UNKNOWN] * len(known), np.zeros(len(known)))
        letters = [any(map(str.isalpha, t)) for t in known]
        return [
            pa.array([n if has else UNKNOWN for n, has in zip(names, letters)]),
            pa.array([float(s) if has else 0.0 for s, has in zip(scores, letters)], pa.float64()),
        ]

    return with_text_columns(docs, text_col, "lang_pred string, lang_score double", make)
