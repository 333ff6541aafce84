"""Repeated lines across documents, by an exact set-similarity join on DataFrame operations alone.

A line is the bag of its five-word shingles.  With shingles in one global order, the rarest
first, two lines of Jaccard similarity 0.8 must share a shingle within a short prefix of both.
Prefixes are joined, pairs that cannot reach the similarity by their lengths or by where the
shared shingle stands are filtered in the join, and what is left is verified in full.

Rarity is judged by the length of a shingle's first word at first, as long words are rare in
every language; counting all shingles would cost more than the join it is to speed up.  Where a
passage stands in many lines, that order puts its shingles into many prefixes.  Lines that hold a
prefix shingle of more than CROWD lines are therefore joined among themselves in the order of real
counts: first with the earliest line of each shingle, which settles most copies, then the rest with
all.  Pairs with any other line share a shingle of at most CROWD lines, so no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscope.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PLACE_BITS = 24
LENGTH_BIT = 57
BEFORE_BITS = 16
CROWD = 128
PLACE = ["kind", "at", "size", "rest", "before"]


def _words(line: Column) -> Column:
    """A number for each word of a line: its length, turned round and in the high bits, then its hash.

    Everything else is built from these numbers, so each word is hashed once.
    """
    words = F.array_remove(F.split(line, " "), "")
    hashed = (1 << LENGTH_BIT) - 1
    return F.transform(words, lambda w: F.shiftleft((-F.length(w)).cast("long"), LENGTH_BIT).bitwiseOR(F.xxhash64(w).bitwiseAND(F.lit(hashed))))


def _counts(line: Column) -> Column:
    """Whether a line has anything but white space."""
    return line.rlike(r"\S")


def _needed(a: Column, b: Column) -> Column:
    """Shingles that bags of sizes ``a`` and ``b`` must share."""
    return F.ceil((a + b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _prefix_length(size: Column) -> Column:
    """How many of the first shingles of a line must hold one that any similar line has in its own prefix."""
    return (size - F.ceil(size * SIMILARITY - 1e-9) + 1).cast("int")


def _prefixes(rows: DataFrame) -> DataFrame:
    """(doc, id, line, kind, size, prefix) of all lines that aren't blank; equal lines are of one kind.

    ``prefix`` holds the hashes of the rarest shingles; the low BEFORE_BITS of each say how many
    shingles of the line come before it at least: none where that would take a search among ties.
    Lines under SHINGLE_WORDS words have no shingles and are only compared whole, by their kind.
    """
    lines = rows.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("line", "body")).where(_counts(F.col("body")))
    lines = lines.select("doc", "id", "line", _words(F.col("body")).alias("words"))
    # A word's order: rare (long) words first, then by hash, then by place in the line.
    place = (1 << PLACE_BITS) - 1
    size = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    order = F.transform(F.slice("words", 1, size), lambda w, i: w.bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long")))
    # Each step copies all words of a line, so this is one step.
    lines = lines.select(
        "doc", "id", "line", "words", size.alias("size"), F.xxhash64("words").alias("kind"), F.sort_array(order).alias("order"), _prefix_length(size).alias("length")
    )
    # Shingles that start with the same word are in no order of their own: all of them belong to the prefix, at one place.
    end = F.get("order", F.col("length") - 1).bitwiseOR(F.lit(place))
    lines = lines.withColumn("head", F.when(F.get("order", "length") > end, F.slice("order", 1, F.col("length"))).otherwise(F.filter("order", lambda v: v <= end)))
    most = (1 << BEFORE_BITS) - 1

    def before(v: Column, i: Column) -> Column:
        tied = F.shiftright(v, PLACE_BITS) == F.shiftright(F.get("head", i - 1), PLACE_BITS)
        return F.when(tied, F.lit(0)).otherwise(F.least(i, F.lit(most)))

    prefix = F.transform(
        "head",
        lambda v, i: F.xxhash64(F.slice("words", v.bitwiseAND(F.lit(place)).cast("int") + 1, SHINGLE_WORDS)).bitwiseAND(F.lit(~most)).bitwiseOR(before(v, i)),
    )
    return lines.select("doc", "id", "line", "kind", "size", F.array_distinct(prefix).alias("prefix"))


def _held(kinds: DataFrame) -> DataFrame:
    """The prefix shingles of ``kinds`` that several of them hold, with how many do."""
    entries = kinds.select("kind", "size", (F.col("size") - F.size("prefix")).alias("rest"), F.explode("prefix").alias("entry")).select(
        "kind", "size", "rest", F.shiftright("entry", BEFORE_BITS).alias("shingle"), F.col("entry").bitwiseAND(F.lit((1 << BEFORE_BITS) - 1)).alias("before")
    )
    holders = entries.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    return entries.join(holders, "shingle").join(kinds.select("kind", F.col("first").alias("at")), "kind")


def _by_count(bags: DataFrame, firsts: DataFrame) -> DataFrame:
    """Prefix shingles of ``bags`` like those of ``_held``, with the order taken from real counts."""
    parts = bags.select("kind", F.size("bag").alias("size"), F.explode("bag").alias("shingle"))
    counts = parts.groupBy("shingle").agg(F.count("*").alias("holders"))
    order = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    lines = parts.join(counts, "shingle").groupBy("kind", "size").agg(order.alias("order")).withColumn("length", _prefix_length(F.col("size")))
    lines = lines.select("kind", "size", (F.col("size") - F.col("length")).alias("rest"), F.posexplode(F.slice("order", 1, F.col("length"))).alias("before", "entry"))
    lines = lines.select("kind", "size", "rest", "before", "entry.*").where("holders > 1")
    return lines.join(firsts.select("kind", F.col("first").alias("at")), "kind")


def _pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(earlier, later, shared): pairs of kinds that may reach SIMILARITY and how many prefix shingles they share.

    Of two lines, the one whose prefix ends first in the global order can share no more than its
    other shingles beyond that prefix.  Pairs that share too few within it are dropped here.
    """
    a = earlier.select("shingle", *(F.col(c).alias(f"{c}_a") for c in PLACE))
    b = later.select("shingle", *(F.col(c).alias(f"{c}_b") for c in PLACE))
    in_order = (F.col("at_a") < F.col("at_b")) & (F.least("size_a", "size_b") >= SIMILARITY * F.greatest("size_a", "size_b"))
    needed = _needed(F.col("size_a"), F.col("size_b")).cast("int")
    # Every shared shingle counts, wherever it stands; the first one tells how many can follow.
    spare = F.least(F.col("size_a") - F.col("before_a"), F.col("size_b") - F.col("before_b")) - needed
    least = needed - F.greatest("rest_a", "rest_b")
    pairs = a.join(b, "shingle").where(in_order).groupBy(F.col("kind_a").alias("earlier"), F.col("kind_b").alias("later"))
    pairs = pairs.agg(F.count("*").alias("shared"), F.max(spare).alias("spare"), F.max(least).alias("least"))
    return pairs.where("spare >= 0 and shared >= least").drop("spare", "least")


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """Kinds that come ``later`` in a pair and are similar to the other one."""
    both = pairs.join(bags.select(F.col("kind").alias("earlier"), F.col("bag").alias("of_earlier")), "earlier").join(
        bags.select(F.col("kind").alias("later"), F.col("bag").alias("of_later")), "later"
    )
    shared = F.size(F.array_intersect("of_earlier", "of_later"))
    return both.where(shared >= _needed(F.size("of_earlier"), F.size("of_later"))).select(F.col("later").alias("kind")).distinct()


def _bags(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(kind, bag) of the lines that ``wanted`` (kind, doc, line) names: shingles, each repeat numbered."""
    by_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("line", "kind")).alias("wanted"))
    lines = rows.join(by_doc, "doc").select(F.split("text", "\n").alias("lines"), F.inline("wanted"))
    lines = lines.select("kind", _words(F.get("lines", "line")).alias("words"))
    hashes = F.transform(F.slice("words", 1, F.size("words") - (SHINGLE_WORDS - 1)), lambda w, i: F.xxhash64(F.slice("words", i + 1, SHINGLE_WORDS)))
    lines = lines.select("kind", F.sort_array(hashes).alias("sorted"))
    first = F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), lambda i: (i == 0) | (F.get("sorted", i) != F.get("sorted", i - 1)))
    lines = lines.withColumn("first", first)
    numbered = F.transform(
        "first",
        lambda at, n: F.transform(
            F.sequence(F.lit(1), F.coalesce(F.get("first", n + 1), F.size("sorted")) - at), lambda repeat: F.xxhash64(F.get("sorted", at), repeat)
        ),
    )
    return lines.select("kind", F.flatten(numbered).alias("bag"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd_size: int = CROWD) -> DataFrame:
    """``docs`` without the lines that are similar to an earlier line of any document.

    Earlier means a smaller id, or the same document further up.  Words are what blanks separate.
    Lines under five words, which have no shingles, go if an earlier line has the same words.
    Lines of white space stay, and so do all rows, even where every line goes.  Null texts stay null; rows that repeat an id and text are treated alike; all columns stay.
    ``crowd_size`` moves work between the two joins and never changes the result.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    whole = docs.select(key.alias("doc"), F.col(text_col).alias("text"), F.struct(*(docs[f"`{c}`"].alias(f"c{n}") for n, c in enumerate(docs.columns) if c != text_col)).alias("row"))
    rows = docs.select(key.alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = stored(
        _prefixes(rows)
        .groupBy("kind")
        .agg(F.min(F.struct("id", "doc", "line")).alias("first"), F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    )
    firsts = kinds.select("kind", "first")
    held = stored(_held(kinds))
    few = held.where(F.col("holders") <= crowd_size)
    near = stored(_pairs(few, few))
    crowded = held.where(F.col("holders") > crowd_size).select("kind").distinct()
    wanted = near.select(F.explode(F.array("earlier", "later")).alias("kind")).union(crowded).distinct()
    bags = stored(_bags(whole, firsts.join(wanted, "kind").select("kind", "first.doc", "first.line")).dropDuplicates(["kind"]))

    crowd = stored(_by_count(bags.join(crowded, "kind", "left_semi"), firsts))
    heads = crowd.groupBy("shingle").agg(F.min(F.struct("at", *(c for c in PLACE if c != "at"))).alias("head")).select("shingle", "head.*")
    pairs = stored(near.union(_pairs(heads, crowd)))
    # One similar line is enough: the likeliest is compared first, the others only where it isn't similar.
    likeliest = pairs.groupBy("later").agg(F.max(F.struct("shared", "earlier")).alias("best")).select("best.earlier", "later")
    found = stored(_similar(likeliest, bags))
    others = pairs.join(found, pairs["later"] == found["kind"], "left_anti").union(_pairs(crowd, crowd.join(found, "kind", "left_anti")))
    later = found.union(_similar(others, bags)).distinct()
    kept = firsts.join(later, "kind", "left_anti").groupBy("first.doc").agg(F.collect_list("first.line").alias("kept"))

    joined = whole.join(kept, "doc", "left").withColumn("lines", F.split("text", "\n"))
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    compared = F.filter(places, lambda n: _counts(F.get("lines", n)))
    gone = F.array_except(compared, F.coalesce("kept", F.array().cast("array<int>")))
    joined = joined.withColumn("gone", gone)
    left = F.array_join(F.transform(F.array_except(places, F.col("gone")), lambda n: F.get("lines", n)), "\n")
    text = F.when(F.size("gone") == 0, F.col("text")).otherwise(left)
    return joined.select(*((text if c == text_col else F.col(f"row.c{n}")).alias(c) for n, c in enumerate(docs.columns)))
