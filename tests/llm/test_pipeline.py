import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def mixed(spark, sample_documents):
    """Sample documents with invented rows: repeated rows and ids, copies, nulls and blanks."""
    draw = random.Random(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    text = " ".join(draw.choice(words) for _ in range(200))
    rows = [(-1, text), (-1, text), (-2, text + " end"), (-3, text.upper()), (-4, None), (-4, None), (-5, ""), (None, "alone " * 3), (None, "alone " * 3)]
    odd = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    return sample_documents.unionByName(odd.select(*[F.col(c).cast(sample_documents.schema[c].dataType) for c in sample_documents.columns]))


def test_near_duplicates_leave_one_document_of_each_group(spark, mixed):
    kept = corpus_pipeline.drop_near_duplicates(spark, mixed, "")
    assert kept.columns == mixed.columns
    odd = [r.doc_id for r in kept.where("doc_id < 0 or doc_id is null").collect()]
    assert sum(d in (-1, -2, -3) for d in odd) == 1
    assert sorted(d for d in odd if d not in (-1, -2, -3, None)) == [-5, -4] and odd.count(None) == 1
    again = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert again.count() == kept.count() < mixed.count()


def test_stages_keep_columns_and_accept_no_rows(spark, mixed, sf001):
    for docs in (mixed, mixed.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, sf001)
            assert out.schema.simpleString() == docs.schema.simpleString()
            assert out.count() <= docs.count()
    assert corpus_pipeline.pack_sequences(spark, mixed.limit(0), sf001).count() == 0
