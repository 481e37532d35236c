import re

import numpy as np
import pytest

from sparkmine.llm import decontamination
from sparkmine.llm.decontamination import drop_contaminated, find_passages

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def _brute_force(rows, items, size=10):
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(len(w) - min(size, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    for doc_id, text in rows:
        w = _words(text)
        hit, found = set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        yield doc_id, len(w), sorted(hit), sorted(found - {None})


@pytest.fixture(params=["one pass", "several passes"])
def benchmark(request, spark, odd_documents, sf001, monkeypatch):
    """Benchmark items of the sample table and invented ones: short, null, repeated."""
    if request.param == "several passes":
        monkeypatch.setattr(decontamination, "PASS_BYTES", 2000)
    passage = next(r.text for r in odd_documents.collect() if r.doc_id == 60)
    rows = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    rows += [(900, " ".join(passage.split()[35:60])), (901, "one, TWO"), (901, "W7"), (902, None), (903, "..."), (None, "a-b-c")]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_equals_brute_force(documents, benchmark):
    want = list(_brute_force([(r.doc_id, r.text) for r in documents.collect()], [tuple(r) for r in benchmark.collect()]))
    got = [(r.doc_id, r.n_words, [i for x in r.hits for i in range(x.first, x.last)], r["items"]) for r in find_passages(documents, benchmark).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    clean = drop_contaminated(documents, benchmark)
    assert clean.schema == documents.schema
    assert clean.count() == sum(not hit for _, _, hit, _ in want)


def test_empty_benchmark(odd_documents, benchmark):
    found = find_passages(odd_documents, benchmark.limit(0))
    assert found.where("size(hits) > 0").count() == 0 and found.count() == odd_documents.count()


def test_a_large_benchmark_still_allows_skips():
    """300,000 words of an invented benchmark leave most of the shift table at its longest skip."""
    draw = np.random.default_rng(1)
    words = np.lib.stride_tricks.sliding_window_view(draw.integers(0, 1 << 63, 300_000).astype(np.uint64), 10)
    patterns = decontamination.Patterns(words, np.arange(len(words)))
    assert (patterns.shift == 9).mean() > 0.8
