"""Removal of long byte strings that occur more than once, by distributed prefix doubling.

Every position gets a name for the string of 1, 2, 4 ... bytes that starts there: the name at
a doubled length comes from the pair of names at a position and half the length on.  Names are
64-bit hashes of the pairs, so each task names its own documents, and Spark sorts names only to
tell which of them are unique; positions leave as soon as theirs is.

Sorting every position at every length would move many times the input.  Windows of WINDOW
bytes are therefore first sorted in runs that share an anchor, with the name of the bytes a run
has in common and the name of all bytes it covers.  Only windows of runs whose common bytes
occur elsewhere, in other surroundings, are sorted one by one at the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segscope.llm.storage import stored

WINDOW = 200
GRAM = 32
HALF = 128
BAND = 48
TILE = 1 << 18

_BYTE_NAMES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LEFT, _RIGHT, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(29)
_PLACE_BITS = np.uint64(0xFFFFFFFF)


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of pairs of names."""
    out = left * _LEFT
    out += (right ^ (right >> _SHIFT)) * _RIGHT
    out ^= out >> _SHIFT
    return out


def _doubled(names: np.ndarray, length: int, to: int) -> np.ndarray:
    """Names at length ``to`` from names at ``length`` (a power of two); ``to`` is at most twice the last one."""
    while length * 2 <= to:
        names = paired(names[:-length], names[length:])
        length *= 2
    return paired(names[: len(names) - (to - length)], names[to - length :]) if to > length else names


def window_names(data: np.ndarray) -> np.ndarray:
    """Names of all strings of WINDOW bytes in ``data``."""
    return _doubled(_BYTE_NAMES[data], 1, WINDOW)


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share an anchor and a band: (core, context, first start, last start).

    The anchor of a window is its GRAM-byte string with the least name, so equal windows have
    equal anchors wherever they stand.  A band holds BAND neighbouring distances from window start
    to anchor; ``core`` names the bytes that all windows of that band have in common, ``context``
    all bytes that the run's windows cover.  ``ends``: for each start in ``data``, where its
    document ends.
    """
    grams = _doubled(_BYTE_NAMES[data], 1, GRAM)
    least = (grams & ~_PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    halves = _doubled(grams, GRAM, HALF)
    cores, names = _doubled(halves, HALF, WINDOW - BAND + 1), _doubled(halves, HALF, WINDOW)
    span, length = WINDOW - GRAM + 1, 1
    while length * 2 <= span:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    least = np.minimum(least[: len(least) - (span - length)], least[span - length :])
    starts = np.flatnonzero(np.arange(len(names)) + WINDOW <= ends[: len(names)])
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    anchor = (least[starts] & _PLACE_BITS).astype(np.int64)
    core = anchor - (anchor - starts) // BAND * BAND
    new = np.flatnonzero((np.diff(core) != 0) | (np.diff(starts) != 1)) + 1
    at = np.concatenate([[0], new])
    first, last = starts[at], starts[np.concatenate([new - 1, [len(starts) - 1]])]
    context = paired(paired(names[first], names[last]), (last - first).astype(np.uint64))
    return cores[core[at]], context, first, last


COVERED, OPEN, PARTNER = 0, 1, 2
RUN_FIELDS = ("core", "context", "doc", "first", "last", "state")
RUN_TYPE = "core long, context long, doc long, first long, last long, state long"


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after the other, and where each text begins and ends."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _records(names: tuple[str, ...], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c).astype(np.int64, copy=False)) for c in columns], list(names))


def _batch_runs(doc: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Columns of RUN_FIELDS for a batch of documents, runs that recur within it settled.

    Of equal runs one goes on, as PARTNER; what they cover is joined and goes on as COVERED.
    """
    found = []
    for start in range(0, max(len(data) - WINDOW + 1, 0), TILE):
        tile = data[start : start + TILE + WINDOW - 1]
        row = np.searchsorted(offsets, np.arange(start, start + len(tile)), "right")
        core, context, first, last = runs(tile, offsets[row] - start)
        found.append((core, context, first + start, last + start))
    if not found:
        return [np.zeros(0, np.int64)] * len(RUN_FIELDS)
    core, context, first, last = (np.concatenate(c) for c in zip(*found))
    row = np.searchsorted(offsets, first, "right") - 1
    order = np.lexsort((context, core))
    new = np.concatenate([[True], (np.diff(core[order]) != 0) | (np.diff(context[order]) != 0)])
    count = np.diff(np.append(np.flatnonzero(new), len(order)))
    head, recurs = order[new], np.zeros(len(order), bool)
    recurs[order] = np.repeat(count > 1, count)
    state = np.where(count > 1, PARTNER, OPEN)
    runs_out = [core[head].view(np.int64), context[head].view(np.int64), doc[row[head]], first[head] - offsets[row[head]], last[head] - offsets[row[head]], state]

    r, f, t = row[recurs], first[recurs], last[recurs]
    begins = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (f[1:] > t[:-1] + 1)])) if len(r) else np.zeros(0, np.int64)
    f, t, r = f[begins], t[np.append(begins[1:], len(t)) - 1] if len(t) else t, r[begins]
    spread = paired(doc[r].view(np.uint64), f.astype(np.uint64)).view(np.int64)
    covered = [spread, spread, doc[r], f - offsets[r], t - offsets[r], np.full(len(r), COVERED)]
    return [np.concatenate(pair) for pair in zip(runs_out, covered)]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = _bytes_of(batch.column(2))
        yield _records(RUN_FIELDS, _batch_runs(batch.column(0).to_numpy(), data, offsets))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by (core, context) to what is known of them: (doc, first, last, state).

    A run whose context occurs twice is COVERED, and one of its kind stays as PARTNER if its core
    has other contexts too.  A run with a context of its own stays OPEN if its core occurs
    elsewhere and leaves if not.  Where a partition begins or ends, the unseen neighbour counts
    as one with the same core: then the run is looked at more closely, which changes no result.
    """
    held, begun = None, False
    for last_batch, batch in _marked_last(batches):
        new = [batch.column(i).to_numpy() for i in range(len(RUN_FIELDS))]
        rows = new if held is None else [np.concatenate([h, n]) for h, n in zip(held, new)]
        # The first of the held rows was decided before and only serves as neighbour.
        core, context, state = rows[0], rows[1], rows[5]
        size, at = len(core), 1 if begun else 0
        until = size if last_batch else size - 1
        if until <= at:
            held = rows
            continue
        near = np.concatenate([[True], core[1:] == core[:-1], [True]])
        equal = np.concatenate([[False], near[1:-1] & (context[1:] == context[:-1]), [False]])
        run, before, after = state != COVERED, slice(at, until), slice(at + 1, until + 1)
        twice = equal[before] | equal[after] | (state[before] == PARTNER)
        others = (near[before] & ~equal[before]) | (near[after] & ~equal[after])
        run = run[before]
        out = []
        for chosen, as_state in ((~run | (run & twice & (state[before] == OPEN)), COVERED), (run & ~twice & others, OPEN), (run & twice & others, PARTNER)):
            out.append([c[before][chosen] for c in rows[2:5]] + [np.full(chosen.sum(), as_state)])
        yield _records(("doc", "first", "last", "state"), [np.concatenate(c) for c in zip(*out)])
        held, begun = [r[until - 1 :] for r in rows], True


def _marked_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    before = None
    for batch in batches:
        if batch.num_rows:
            if before is not None:
                yield False, before
            before = batch
    if before is not None:
        yield True, before


def _name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(name, doc, start, weight) of every window of the OPEN and PARTNER runs of documents."""
    for batch in batches:
        out = []
        for doc, text, pieces in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            first, last, state = (pieces.values.field(n).to_numpy() for n in ("first", "last", "state"))
            for f, t, s in zip(first, last, state):
                if s != COVERED:
                    names = window_names(data[f : t + WINDOW]).view(np.int64)
                    out.append((names, np.full(len(names), doc), np.arange(f, t + 1), np.full(len(names), s)))
        if out:
            yield _records(("name", "doc", "start", "weight"), [np.concatenate(c) for c in zip(*out)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, pieces, starts in zip(batch.column(2), batch.column(3), batch.column(4)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if pieces.is_valid:
                first, last, state = (pieces.values.field(n).to_numpy() for n in ("first", "last", "state"))
                np.add.at(edges, first[state == COVERED], 1)
                np.add.at(edges, last[state == COVERED] + WINDOW, -1)
            if starts.is_valid:
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        sizes, removed, spans, kept = zip(*out) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row without any byte that a repeated string of WINDOW bytes covers.

    Returns (``id_col``, n_bytes, n_removed, n_spans, kept): the length in UTF-8 bytes, how many
    bytes went, in how many separate runs, and the remaining bytes, which may start or end
    within a character.  A string counts as repeated if it starts anywhere else in the corpus,
    the same text included; strings don't run on from one text to the next.  Null texts count as
    empty; rows that repeat an id or a whole row are texts of their own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("doc"), F.col(id_col).alias("id"), text.cast("binary").alias("text"))
    sorted_runs = rows.mapInArrow(_find_runs, RUN_TYPE).repartitionByRange("core", "context", "doc").sortWithinPartitions("core", "context")
    known = sorted_runs.mapInArrow(_compare_neighbours, "doc long, first long, last long, state long")
    pieces = stored(known.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "state")).alias("pieces")))

    unsettled = pieces.where(F.exists("pieces", lambda p: p["state"] != COVERED))
    windows = rows.join(unsettled, "doc").mapInArrow(_name_windows, "name long, doc long, start long, weight long")
    repeated = windows.groupBy("name").agg(F.sum("weight").alias("n")).where("n > 1").select("name")
    starts = windows.where(F.col("weight") == OPEN).join(repeated, "name").groupBy("doc").agg(F.collect_set("start").alias("starts"))
    cut = rows.join(pieces, "doc", "left").join(starts, "doc", "left").mapInArrow(
        _cut, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumnRenamed("id", id_col)
