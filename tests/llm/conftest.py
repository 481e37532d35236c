import random

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows: copies, near copies, shared passages, nulls, blanks and repeated ids."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [draw.choice(words) for _ in range(n)]
    passage = text(50)
    base = text(120)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE  two"), (5, "one"), (None, "a b c d"), (None, "a b c d"), (6, "x " * 90)]
    for i in range(10, 50):
        near = list(base)
        for _ in range(i % 5):
            near[draw.randrange(120)] = "changed"
        rows.append((i, " ".join(near)))
    rows += [(50 + i, " ".join(text(30) + passage + text(i)) + "\n") for i in range(20)]
    rows += [(80 + i, " ".join(text(5)) + " été " + " ".join(text(60))) for i in range(10)]
    rows += [(100, " ".join(text(30_000))), (100, " ".join(base)), (101, " ".join(base).upper())]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n_words int").repartition(5)


@pytest.fixture(scope="session")
def sample_documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(params=["odd", "sample", "empty"])
def documents(request, odd_documents, sample_documents):
    """Odd rows, the sample table and no rows."""
    return {"odd": odd_documents, "sample": sample_documents, "empty": odd_documents.limit(0)}[request.param]
