"""Prefix tries and centroid clusters against plain versions, on small odd rows."""

import hashlib
import random

import numpy as np
from by_hand import clusters, trie_nodes

from segscope.llm import centroid_clusters, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, node string"


def described(rows):
    return {(r[0], r[1]): tuple(r[2:]) for r in rows}


def test_trie_equals_plain_version(spark):
    # Made-up chats that share beginnings; the last columns only clash with inner names.
    draw = random.Random(3)
    talks = {n: [(draw.choice(["user", "assistant"]), draw.choice(["", "yes", "ünï", "no way"])) for _ in range(draw.choice([1, 2, 3, 9]))] for n in range(70)}
    talks |= {n: talks[5][:9] for n in range(200, 300)}
    talks[400] = [("user", "long " * 2000)] * 40
    talks[401] = talks[400][:23] + [("user", "")]
    rows = [(c, t, role, text, 1, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, t or None, role or None, text or None, d, n) for c, t, role, text, d, n in rows]
    draw.shuffle(rows)
    talks |= {9999: [], -3: []}
    ids = spark.createDataFrame([(9999,), (-3,), (5,)], "conv_id long")
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids)
    got = prefix_trie.described_nodes(trie).collect()
    want = trie_nodes(talks)
    assert len(got) == len(want) and described(got) == want


def test_trie_of_nothing_and_of_unnamed_turns(spark):
    empty = prefix_trie.build_trie(spark.createDataFrame([], TURNS))
    assert prefix_trie.described_nodes(empty).count() == 0
    same = spark.createDataFrame([(None, 1, "user", "a", 0, ""), (None, 1, "user", "a", 0, "")], TURNS)
    rows = prefix_trie.build_trie(same).nodes.collect()
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in rows) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_digest_reads_far_apart_ids_in_order(spark):
    ids = [5_000_000, 3, 4097, 70_000, 4096, 11]
    turns = spark.createDataFrame([(n, 0, "user", "hi", 0, "") for n in ids], TURNS)
    digest = prefix_trie.end_digests(prefix_trie.build_trie(turns)).collect()
    assert [r.ends_sha256 for r in digest] == [hashlib.sha256(b"3,11,4096,4097,70000,5000000").hexdigest()]


def test_clusters_equal_plain_version(spark):
    draw = np.random.default_rng(8)
    rows = [(n, (draw.normal(size=64) * draw.choice([0.05, 1, 9])).round(2).tolist()) for n in range(300)]
    rows += [(n + 1000, rows[4][1]) for n in range(150)] + [rows[7], rows[7]]
    rows += [(901, None), (902, []), (903, [0.5] * 63), (904, [float("nan")] * 64), (905, [None] + [0.0] * 63), (906, [float("-inf")] * 64)]
    table = spark.createDataFrame([(n, v, "x") for n, v in rows], "vec_id long, embedding array<double>, cluster string").repartition(4)
    got = centroid_clusters.cluster_vectors(table).collect()
    want, centroids = clusters(rows)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(want)
    assert all(r.centroid == centroids[r.cluster] and r.inertia == sum(w[2] for w in want) for r in got)
    assert all(r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster) for r in got)


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(None, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [0.0, 0.0])], schema)
    got = centroid_clusters.cluster_vectors(few, dims=2).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0}
    assert centroid_clusters.cluster_vectors(few.where("false"), dims=2).count() == 0


def test_nearest_takes_the_smaller_number_among_equals():
    centroids = np.array([[4, 0], [0, 4], [0, 4], [9, 9]])
    cluster, distance = centroid_clusters.nearest(np.array([[0, 0], [1, 3], [9, 9]]), centroids)
    assert cluster.tolist() == [0, 1, 3] and distance.tolist() == [16, 2, 0]
