"""Benchmark passages in training text, found by spaced seeds that tolerate replaced words.

A mask of ones and zeros slides over the words of benchmark items and documents; the words
under its ones are hashed, those under its zeros may differ.  Where a document and an item
share a hash, both texts are laid side by side and compared around the hit.

However the replaced words are spread, no passage is missed: an item of five words or more with
SIMILARITY of its words left has a place where one of the masks fits, as has every stretch of
LEAST_WORDS equal words that counts.  Shorter items are matched as whole word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.annotate import with_text_columns

MASKS = ("1111", "11011", "11101", "10111")
SHORT_MASKS = ("1", "11", "111")  # each for the items of just that many words
SIMILARITY = 0.8
LEAST_WORDS = 12
WORDS_IN_BLOCK = 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without the signs around them, so that quoting and punctuation don't hide a passage; freestanding signs are empty."""
    return [w.strip(b".,;:!?\"'()[]") for w in (text or "").lower().encode().split()]


def _seeds(words: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``words`` (numbers, 0 for unknown) under a mask and where they start; none on unknown words."""
    size = len(words) - len(mask) + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    known, hashes = np.ones(size, bool), np.full(size, len(mask), np.uint64)
    for place in (n for n, c in enumerate(mask) if c == "1"):
        part = words[place : place + size]
        known &= part != 0
        hashes = (hashes ^ part.astype(np.uint64)) * _MIX
        hashes ^= hashes >> np.uint64(31)
    starts = np.flatnonzero(known)
    return hashes[starts], starts


class Benchmark:
    """Items of one block: their words as numbers and the sorted hashes of their seeds."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.ids = [i for i, _ in items]
        texts = [[w for w in words_of(t) if w] for _, t in items]
        self.numbers = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        self.items = [np.array([self.numbers[w] for w in t], np.int64) for t in texts]
        self.seeds = {}
        for mask in (*SHORT_MASKS, *MASKS):
            found = [(*_seeds(words, mask), n) for n, words in enumerate(self.items) if mask in MASKS or len(words) == len(mask)]
            hashes = np.concatenate([h for h, _, _ in found] or [np.zeros(0, np.uint64)])
            at = np.array([(n, p) for _, places, n in found for p in places], np.int64).reshape(-1, 2)
            order = np.argsort(hashes, kind="stable")
            self.seeds[mask] = hashes[order], at[order]

    def _aligned(self, words: np.ndarray, item: int, shift: int) -> tuple[int, int]:
        """(first document word, matching words) where item and document run side by side; (0, 0) if too few match.

        The whole item counts if SIMILARITY of its words match.  Otherwise its best stretch does with
        LEAST_WORDS matches: there, a match counts 1 and a replaced word as much below zero as keeps
        SIMILARITY of the stretch equal.
        """
        own = self.items[item]
        begin, end = max(0, -shift), min(len(own), len(words) - shift)
        equal = (own[begin:end] == words[begin + shift : end + shift]) & (own[begin:end] != 0)
        matching = int(equal.sum())
        if matching and matching >= SIMILARITY * len(own) - 1e-9:
            return begin + shift + int(np.argmax(equal)), matching
        if matching < LEAST_WORDS:
            return 0, 0
        total = np.concatenate([[0.0], np.cumsum(np.where(equal, 1.0, -SIMILARITY / (1 - SIMILARITY)))])
        low = np.minimum.accumulate(total)
        stop = int(np.argmax(total - low))
        start = int(np.argmin(total[: stop + 1]))
        matching = int(equal[start:stop].sum())
        return (begin + shift + start, matching) if matching >= LEAST_WORDS else (0, 0)

    def overlaps(self, text: str | None) -> dict[int, tuple[int, int]]:
        """Item number to (first document word, matching words) for items that the text contains.

        SIMILARITY of the whole item must match, or a stretch of it with LEAST_WORDS equal words.
        """
        numbers = self.numbers
        words = np.array([numbers.get(w, 0) if w else -1 for w in words_of(text)], np.int64)
        original = np.flatnonzero(words >= 0)
        words = words[original]
        tried: set[tuple[int, int]] = set()
        for mask, (known, at) in self.seeds.items():
            if not len(known):
                continue
            hashes, places = _seeds(words, mask)
            if mask in SHORT_MASKS:  # one place is enough, and common words have many
                hashes, first = np.unique(hashes, return_index=True)
                places = places[first]
            left, right = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
            for k in np.flatnonzero(right > left):
                tried.update((int(item), int(places[k] - place)) for item, place in at[left[k] : right[k]])
        found: dict[int, tuple[int, int]] = {}
        for item, shift in sorted(tried):
            start, matching = self._aligned(words, item, shift)
            if matching > found.get(item, (0, 0))[1]:
                found[item] = int(original[start]), matching
        return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, words_in_block: int) -> Iterator[Benchmark]:
    """The benchmark in parts of about ``words_in_block`` words, each small enough to send to every task."""
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = -(-total // words_in_block)
    for part in range(parts):
        yield Benchmark([tuple(r) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()])


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", words_in_block: int = WORDS_IN_BLOCK,
) -> DataFrame:
    """(``id_col``, ``item_col``, first_word, n_matching, item_words): each benchmark item that a document contains.

    A benchmark of any size is searched for: documents are read once for each block of
    ``words_in_block`` benchmark words.  Freestanding punctuation is no word of an item and never
    separates words, but counts in ``first_word``.  Null and empty texts on either side match nothing;
    repeated documents and items give repeated rows; other columns are ignored.
    """
    item_type = benchmark.schema[item_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = None
    for block in _blocks(benchmark, item_col, item_text_col, words_in_block):

        def make(texts: pa.Array, block: Benchmark = block) -> list[pa.Array]:
            found = [
                [{"item": block.ids[n], "first_word": a, "n_matching": m, "item_words": len(block.items[n])} for n, (a, m) in block.overlaps(t.as_py()).items()]
                for t in texts
            ]
            return [pa.array(found, pa.list_(pa.struct([("item", item_arrow), ("first_word", pa.int64()), ("n_matching", pa.int64()), ("item_words", pa.int64())])))]

        item_arrow = pa.array(block.ids).type
        part = with_text_columns(rows, "text", f"found array<struct<item:{item_type},first_word:bigint,n_matching:bigint,item_words:bigint>>", make)
        part = part.select("id", F.inline("found"))
        out = part if out is None else out.union(part)
    if out is None:
        out = docs.sparkSession.createDataFrame([], f"id {docs.schema[id_col].dataType.simpleString()}, item {item_type}, first_word long, n_matching long, item_words long")
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", words_in_block: int = WORDS_IN_BLOCK) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, be it a single word; all columns stay, and no row is shuffled."""
    for block in _blocks(benchmark, item_col, item_text_col, words_in_block):

        def make(texts: pa.Array, block: Benchmark = block) -> list[pa.Array]:
            return [pa.array([bool(block.overlaps(t.as_py())) for t in texts], pa.bool_())]

        docs = with_text_columns(docs, text_col, "_contaminated boolean", make).where("not _contaminated").drop("_contaminated")
    return docs
