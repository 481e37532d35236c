import re

import numpy as np

from sparkmine.llm.components import connected_components
from sparkmine.llm.jaccard_join import linked_sets, near_duplicates


def _sets(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        size = min(3, len(words))
        yield doc_id, frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if size else frozenset()


def _brute_force(rows):
    sets = list(_sets(rows))
    group = list(range(len(sets)))
    order = sorted((i for i in range(len(sets)) if sets[i][1]), key=lambda i: len(sets[i][1]))
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            a, b = sets[i][1], sets[j][1]
            if 100 * len(a) < 90 * len(b):
                break
            if group[i] != group[j] and 100 * len(a & b) >= 90 * len(a | b):
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(sets, group):
        least[g] = min(x for x in (least.get(g), doc_id) if x is not None) if least.get(g) is not None or doc_id is not None else None
    return sorted(((d, len(s), least[g] if s else d) for (d, s), g in zip(sets, group)), key=str)


def test_equals_brute_force(documents):
    got = near_duplicates(documents)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute_force(rows)


def test_search_connects_all_similar_sets():
    draw = np.random.default_rng(3)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([draw.permutation(base)[: 200 - k % 23], draw.integers(1000, 9000, k % 13).astype(np.uint64)])) for k in range(80)]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))
    a, b = linked_sets(sets, 90)
    assert all(near(sets[i], sets[j]) for i, j in zip(a, b))
    group = list(range(80))
    for i, j in zip(a, b):
        group = [group[i] if g == group[j] else g for g in group]
    assert all(group[i] == group[j] for i in range(80) for j in range(i) if near(sets[i], sets[j]))


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(edges).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
