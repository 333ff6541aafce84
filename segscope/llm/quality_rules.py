"""Quality rules learned as an ordered decision list and applied as Spark expressions.

Sequential covering on labelled statistics: a rule is a conjunction of thresholds, grown on
two thirds of the rows still uncovered and pruned on the rest.  The learned list is plain
data, readable and storable, and becomes one conditional expression.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
PLACE_BITS = 26
COMPARE = {"<=": operator.le, ">": operator.gt}
FEATURES = ("n_words", "word_length", "symbol_share", "mark_share", "dup_line_share", "repeat_share")


def _times_each(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _repeated_words(windows: Column, ordered: Column) -> tuple[Column, Column]:
    """Starts of windows that occur twice or more, and how many words such windows cover."""

    def hashed(v: Column) -> Column:
        return F.get(windows, v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int"))

    def same(v: Column, other: Column) -> Column:
        return F.coalesce((F.shiftright(v, PLACE_BITS) == F.shiftright(other, PLACE_BITS)) & (hashed(v) == hashed(other)), F.lit(False))

    starts = F.sort_array(
        F.transform(
            F.filter(ordered, lambda v, i: same(v, F.get(ordered, i - 1)) | same(v, F.get(ordered, i + 1))),
            lambda v: v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)),
        )
    )
    at = F.col("_starts")
    reach = F.transform(at, lambda v, i: F.least(F.coalesce(F.get(at, i + 1) - v, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    return starts, F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every whole text: one row per input row, other columns ignored, null texts empty.

    n_words, word_chars (code points in words), n_symbols, n_marks (``!`` and ``?``), n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in windows of 8 words
    that occur twice or more in the text).  Everything stays within a row,
    so neither a hot source nor a long text meets a shuffle.
    """
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    rows = rows.select(
        "_id",
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        _times_each(text, SYMBOLS).cast("long").alias("n_symbols"),
        _times_each(text, "!?").cast("long").alias("n_marks"),
        lines.alias("_lines"),
    )
    words = F.col("_words")
    count = F.size(words)
    rows = rows.select(
        "*",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice(words, 1, F.greatest(count - (WINDOW_WORDS - 1), F.lit(0))),
            lambda w, i: F.xxhash64(F.slice(words, i + 1, WINDOW_WORDS)),
        ).alias("_windows"),
    )
    windows = F.col("_windows")
    high = F.lit(-1 << PLACE_BITS)
    rows = rows.withColumn("_ordered", F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long")))))
    starts, covered = _repeated_words(windows, F.col("_ordered"))
    return rows.withColumn("_starts", starts).select(
        F.col("_id").alias(id_col), count.cast("long").alias("n_words"), "word_chars", "n_symbols", "n_marks",
        "n_dup_lines", covered.alias("n_repeat_words"),
    )


def features() -> dict[str, Column]:
    """What rules compare with thresholds, from the columns of ``statistics``; 0 where a text has no word."""
    share = {
        "word_length": ("word_chars", "n_words"),
        "symbol_share": ("n_symbols", "word_chars"),
        "mark_share": ("n_marks", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_words"),
        "repeat_share": ("n_repeat_words", "n_words"),
    }
    made = {name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for name, (a, b) in share.items()}
    return {"n_words": F.col("n_words").cast("double")} | made


@dataclass(frozen=True)
class Rule:
    """Rejects a text for which all (feature, comparison, threshold) conditions hold."""

    conditions: tuple[tuple[str, str, float], ...]

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([COMPARE[how](table[name], limit) for name, how, limit in self.conditions])

    def expression(self) -> Column:
        known, out = features(), F.lit(True)
        for name, how, limit in self.conditions:
            out = out & COMPARE[how](known[name], F.lit(limit))
        return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most_conditions: int) -> Rule | None:
    """Adds the condition with the largest information gain until no good text is covered."""
    conditions, inside = [], np.ones(len(bad), bool)
    while len(conditions) < most_conditions and (inside & ~bad).any():
        hits, size = (inside & bad).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            seen = np.unique(np.quantile(values[inside], np.linspace(0, 1, 41), method="lower"))
            for limit in (seen[1:] + seen[:-1]) / 2:  # halfway, so that unseen texts near either side fall right
                for how, compare in COMPARE.items():
                    left = inside & compare(values, limit)
                    good_left = (left & bad).sum()
                    if good_left:
                        found = good_left * (np.log2(good_left / left.sum()) - np.log2(hits / size))
                        if found > gain:
                            best, gain = (name, how, float(limit)), found
        if best is None:
            break
        conditions.append(best)
        inside &= COMPARE[best[1]](table[best[0]], best[2])
    return Rule(tuple(conditions)) if conditions else None


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """The shortest beginning of ``rule`` that separates unseen rows best, and its precision there."""
    best = (-2.0, rule, 0.0)
    for length in range(1, len(rule.conditions) + 1):
        part = Rule(rule.conditions[:length])
        covered = part.covers(table)
        hits, size = (covered & bad).sum(), max(covered.sum(), 1)
        best = max(best, ((2 * hits - size) / size, part, hits / size), key=lambda b: b[0])
    return best[1], best[2]


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_conditions: int = 4, precision: float = 0.9, seed: int = 7
) -> list[Rule]:
    """Rules that cover the ``bad`` rows of ``table`` (feature to values), most useful first.

    A rule enters the list only if ``precision`` of the unseen rows that it covers are bad;
    learning ends once no rule does for three splits of the rows in a row.
    """
    rules, draw, misses = [], np.random.default_rng(seed), 0
    left = np.arange(len(bad))
    while len(rules) < most_rules and misses < 3 and bad[left].sum() >= 6:
        seen = draw.random(len(left)) < 2 / 3
        grow, prune = left[seen], left[~seen]
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], most_conditions)
        reached = 0.0
        if rule is not None:
            rule, reached = _prune(rule, {k: v[prune] for k, v in table.items()}, bad[prune])
        if reached < precision:
            misses += 1
            continue
        rules.append(rule)
        misses = 0
        left = left[~rule.covers({k: v[left] for k, v in table.items()})]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality", most_rows: int = 20_000) -> list[Rule]:
    """Rules learned from at most ``most_rows`` labelled documents (0 bad, 1 good), chosen by a hash of their id."""
    chosen = (
        labels.where(F.col(quality_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_key"), (F.col(quality_col) == 0).alias("_bad"))
        .orderBy(F.xxhash64("_key"), "_key", "_bad")
        .limit(most_rows)
    )
    texts = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_body")).join(chosen, "_key")
    texts = texts.select(F.struct("_key", "_bad").alias("_key"), "_body")
    rows = statistics(texts, "_key", "_body").select("_key._bad", *(c.alias(name) for name, c in features().items())).collect()
    bad = np.array([r[0] for r in rows], bool)
    return learn_rules({name: np.array([r[k] for r in rows], float) for k, name in enumerate(FEATURES, 1)}, bad)


def apply_rules(counted: DataFrame, rules: list[Rule], to_col: str = "rule") -> DataFrame:
    """``counted`` (from ``statistics``) with the number of the first rule that rejects a text, null if none does."""
    first = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        first = F.when(rules[number - 1].expression(), F.lit(number)).otherwise(first)
    return counted.withColumn(to_col, first)
