"""Plain versions of operators, for comparison on small tables."""

import hashlib

import numpy as np


def trie_nodes(conversations):
    """{(smallest id, depth): values} from {id: [(role, text), ...]}."""
    members, ends = {}, {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
        ends.setdefault(tuple(turns), []).append(number)
    out = {}
    for node, own in members.items():
        under = [n for n in members if n[: len(node)] == node]
        childless = [n for n in under if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in under)]
        out[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(own),
            sum(len(n) == len(node) + 1 for n in under),
            len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
    return out


def clusters(rows, dims=64, k=16, rounds=3):
    """{id: (cluster, distance)} and the centroids, by measuring every vector against every centroid."""
    kept = [(i, np.array(v, np.float64)) for i, v in rows if v is not None and len(v) == dims and None not in v and np.isfinite(np.array(v, float)).all()]
    points = {n: [int(x) for x in np.floor(v * 64)] for n, (_, v) in enumerate(kept)}
    first = sorted(points, key=lambda n: (hashlib.sha256(f"1:{kept[n][0]}".encode()).hexdigest(), points[n]))[:k]
    centroids = [points[n] for n in first]

    def assign():
        return {n: min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)) for n, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            own = [points[n] for n in points if found[n][1] == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return [(kept[n][0], j, d) for n, (d, j) in assign().items()], centroids
