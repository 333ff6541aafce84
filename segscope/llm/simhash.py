"""Near-duplicate documents by SimHash: fingerprints, pigeonhole blocks, linked groups."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from segscope.llm.components import components
from segscope.llm.storage import settled, stored

HASH_SEED = 42
CROWD = 256
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) words of ``text``; 0 where it has no word.

    A bit is set if it is set in over half the hashes of the word shingles, repeats included.
    A text with fewer words than a shingle is hashed whole.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), HASH_SEED)
    shingles = zip(*(words[k:] for k in range(shingle_words)))
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[start : start + VOTES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint): one row per input row, the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("fingerprint", LongType())]))


def _split(mask: int, max_distance: int) -> list[int]:
    """Masks that keep two of the blocks into which the bits outside ``mask`` are split, beside ``mask`` itself.

    There are two blocks more than bits that may differ, so a close pair agrees under one mask at least.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    blocks = [sum(1 << b for b in free[k :: max_distance + 2]) for k in range(max_distance + 2)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def _shared_blocks(rows: DataFrame, masks: list[int], max_distance: int) -> DataFrame:
    """(fingerprint, mask, bits, holders): the blocks of ``rows`` that several fingerprints share.

    ``rows`` has the columns fingerprint and mask; each of its masks is split further.
    """
    signed = [[m - (1 << 64) if m >> 63 else m for m in (mask, *_split(mask, max_distance))] for mask in masks]
    finer = rows.sparkSession.createDataFrame([(m, k) for m, *kept in signed for k in kept], "mask long, kept long")
    # As many rows as there are masks, whatever the number of documents.
    blocks = rows.join(F.broadcast(finer), "mask").select("fingerprint", F.col("kept").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("kept")).alias("bits"))
    holders = blocks.groupBy("mask", "bits").agg(F.count("*").alias("holders")).where("holders > 1")
    return blocks.join(holders, ["mask", "bits"])


def links(distinct: DataFrame, max_distance: int = 2, crowd_size: int = CROWD) -> DataFrame:
    """(a, b): all pairs of fingerprints at most ``max_distance`` bits apart, the smaller one first.

    Fingerprints are joined on the blocks they share and the Hamming distance of each pair is
    verified.  A block that more than ``crowd_size`` of them share is split again by the same rule
    instead, so none is joined with more than that many others of a block and no close pair is lost.
    ``crowd_size`` never changes the result; it is 2 to the power of ``max_distance`` + 2 at least.
    """
    if max_distance < 0 or crowd_size < 1 << (max_distance + 2):
        raise ValueError("max_distance is negative, or too large for crowd_size")
    rows, masks, found = distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], []
    while True:
        blocks = settled(_shared_blocks(rows, masks, max_distance))
        few = blocks.where(F.col("holders") <= crowd_size)
        a, b = (few.select("mask", "bits", F.col("fingerprint").alias(name)) for name in "ab")
        apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        found.append(a.join(b, ["mask", "bits"]).where((F.col("a") < F.col("b")) & (apart <= max_distance)).select("a", "b"))
        rows = blocks.where(F.col("holders") > crowd_size).select("fingerprint", "mask").distinct()
        masks = [m % (1 << 64) for (m,) in rows.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.union, found).distinct()


def _rooted(marked: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, first_id, root): the smallest id of each fingerprint in ``marked`` and the group it belongs to."""
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = components(links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """One row per input row: (``id_col``, fingerprint, component_id).

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, itself included.  Fingerprints
    come as 16 lower-case hex digits.

    Null and blank texts have fingerprint zero and are linked like any others; repeated rows
    stay; an empty table gives an empty one; other columns are ignored.  Exact copies meet in
    one fingerprint before anything is linked.
    """
    marked = settled(fingerprints(docs, id_col, text_col, shingle_words))
    rooted = _rooted(marked, max_distance)
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that of the smallest id; all columns stay.

    Rows without an id come last.  Among rows that share an id, a hash of their content decides;
    of equal rows one stays.
    """
    content = F.xxhash64(*(docs[f"`{c}`"] for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()))
    # Rows are numbered once and stored: only their numbers tell equal rows apart.
    numbered = stored(docs.select("*", content.alias("_content"), F.monotonically_increasing_id().alias("_row")))
    order = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), "_content", "_row")
    marked = settled(fingerprints(numbered.select(order.alias("order"), F.col(text_col).alias("text")), "order", "text", shingle_words))
    first = _rooted(marked, max_distance).groupBy("root").agg(F.min("first_id").alias("first")).select("first._row")
    return numbered.join(first, "_row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
