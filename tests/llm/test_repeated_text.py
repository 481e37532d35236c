import re
from collections import Counter

from sparkmine.llm.repeated_text import remove_repeats


def _brute_force(rows, size=35):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    count = Counter(tuple(w[i : i + size]) for _, w in words for i in range(len(w) - size + 1))
    for doc_id, w in words:
        gone = {i + k for i in range(len(w) - size + 1) if count[tuple(w[i : i + size])] > 1 for k in range(size)}
        yield doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


def test_equals_brute_force(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    got = [tuple(r) for r in remove_repeats(documents).collect()]
    assert sorted(got, key=str) == sorted(_brute_force(rows), key=str)


def test_windows_longer_than_a_run(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = [tuple(r) for r in remove_repeats(odd_documents, 100).collect()]
    assert sorted(got, key=str) == sorted(_brute_force(rows, 100), key=str)


def test_frequent_anchors_meet_window_by_window(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    for frequent in (2, 5):
        got = [tuple(r) for r in remove_repeats(documents, frequent=frequent).collect()]
        assert sorted(got, key=str) == sorted(_brute_force(rows), key=str)
