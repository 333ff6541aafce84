"""Byte-level BPE encoding and decoding of whole texts, exact and in linear time.

Encoding walks a word once: an Aho-Corasick automaton gives the longest token that starts
at each byte, and a token is appended only if the pair it forms with the one before is
compatible, that is, if merging both tokens' bytes together would give just these two
tokens.  Where no token fits, the walk backs up.  Compatible neighbours are enough for the
whole sequence to equal the result of the merge rules.  Decoding gathers token bytes from
one flat array through an offset table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

# Public split pattern of byte-level BPE vocabularies: contractions, then runs of letters, digits, signs and blanks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS_KEPT = 700_000
PAIRS_KEPT = 2_000_000
ROWS_AT_ONCE = 256
BYTES_AT_ONCE = 16 << 20


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Bpe:
    """A vocabulary with its merge rules, read from a ``tokenizers`` JSON file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, byte_of = spec["model"], printable_bytes()
        self.ids = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        for text, i in self.special.items():
            if self.ids.get(text.encode()) == i:
                del self.ids[text.encode()]
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in self.ids.items():
            self.tokens[i] = token

        # rank: when a token comes into being; parts: the two tokens it is merged from (itself if it is a byte).
        self.rank, self.parts, self.merged = [-1] * size, [(i, i) for i in range(size)], {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (self.ids[bytes(byte_of[c] for c in part)] for part in (pair.split(" ") if isinstance(pair, str) else pair))
            made = self.ids[self.tokens[left] + self.tokens[right]]
            self.merged[left, right] = rank
            if self.rank[made] < 0:
                self.rank[made], self.parts[made] = rank, (left, right)

        self.sizes = [len(token) for token in self.tokens]
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [self._longest_prefix(token) for token in self.tokens]
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

        shown = [self.tokens[i] for i in range(size)]
        for text, i in self.special.items():
            shown[i] = text.encode()
        self.lengths = np.array([len(t) for t in shown], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.flat = np.frombuffer(b"".join(shown), np.uint8)

    def _longest_prefix(self, token: bytes) -> int:
        for end in range(len(token) - 1, 0, -1):
            if (i := self.ids.get(token[:end])) is not None:
                return i
        return -1

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` apart when their bytes stand together.

        Undoes the merges inside both tokens from the latest to the earliest.  At each state the
        two tokens at the border must not have a merge that would have come before the one undone last.
        """
        before = len(self.merged)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            a, b = self.rank[left], self.rank[right]
            if a < 0 and b < 0:
                return True
            # One rule merges from the left: at equal rank the right token's merge came last,
            # and the border's own merge would have come before it.
            if a > b:
                before, left = a, self.parts[left][1]
            else:
                before, right = b + 1, self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8").decode("latin-1")
        sizes, compatible, size = self.sizes, self.compatible, len(data)
        longest = [-1] * (size + 1)
        for end, token in self.automaton.iter(data):
            longest[end + 1 - sizes[token]] = token
        last, at, token = -1, 0, longest[0]
        out: list[int] = []
        dead: set[int] = set()  # bytes from which no compatible token leads on
        while at < size:
            end = at + sizes[token]
            if end not in dead:
                good = last < 0 or compatible.get(last << 32 | token)
                if good is None:
                    good = compatible[last << 32 | token] = self._fits(last, token)
                if good:
                    out.append(token)
                    last, at, token = token, end, longest[end]
                    continue
            token = self.shorter[token]
            while token < 0:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
                token, last = self.shorter[token], out[-1] if out else -1
        return out

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.specials is None:
            return self._encode_plain(text)
        out, start = [], 0
        for found in self.specials.finditer(text):
            out.append(self._encode_plain(text[start : found.start()]))
            out.append(self.special[found[0]].to_bytes(4, "little"))
            start = found.end()
        out.append(self._encode_plain(text[start:] if start else text))
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        known, words = self.known, self.words.findall(text)
        if len(known) > WORDS_KEPT:
            known.clear()
        if len(self.compatible) > PAIRS_KEPT:
            self.compatible.clear()
        for word in set(words).difference(known):
            known[word] = np.array(self.encode_word(word), "<u4").tobytes()
        return b"".join(map(known.__getitem__, words))

    def decode(self, packed: bytes) -> bytes:
        """UTF-8 bytes of packed token ids."""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or not ends[-1]:
            return b""
        places = np.repeat(self.offsets[ids] - (ends - lengths), lengths) + np.arange(ends[-1])
        return self.flat[places].tobytes()


_loaded: dict[str, Bpe] = {}


def _vocabulary(name: str) -> Bpe:
    """The vocabulary of a file that Spark sent to this executor, built once per Python worker."""
    if name not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _loaded[name] = Bpe(f.read())
    return _loaded[name]


def _send(df: DataFrame, vocabulary: str) -> str:
    df.sparkSession.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rsplit("/", 1)[-1]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with few rows, so that long texts don't add up in memory."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        yield batch.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_tokens, token_ids): every whole text as ids of ``vocabulary``, a ``tokenizers`` JSON file.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the format in which
    training loaders map them.  Strings of special tokens become their ids, as the ``tokenizers``
    library does.  Null and empty texts have no token; repeated rows stay; other columns are ignored.
    """
    name = _send(docs, vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(name)
        for part in (part for batch in batches for part in _slices(batch)):
            packed = [bpe.encode(t.as_py()) for t in part.column(1)]
            counts = pa.array([len(p) // 4 for p in packed], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(packed, pa.binary())], ["id", "n_tokens", "token_ids"])

    schema = StructType([rows.schema["id"], StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", to_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its packed token ids in ``to_col``; null ids give an empty text.

    Bytes that don't form UTF-8, as ids cut out of a sequence may give, become U+FFFD.
    """
    name = _send(encoded, vocabulary)
    rest = [c for c in encoded.columns if c != to_col]
    at = rest.index(ids_col)
    schema = StructType([*(encoded.schema[c] for c in rest), StructField(to_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(name)
        for part in (part for batch in batches for part in _slices(batch)):
            texts = [bpe.decode(p.as_py() or b"").decode("utf-8", "replace") for p in part.column(at)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*rest, to_col])

    return encoded.select(*(F.col(f"`{c}`") for c in rest)).mapInArrow(run, schema)
