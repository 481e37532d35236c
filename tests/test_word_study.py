"""The word-rating study reads the review texts once."""

from sparkmine.plans import text


def test_texts_are_tokenised_once(spark, sf001):
    plan = text.word_rating_tests(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "reviewText" not in plan and "regexp_extract_all" not in plan
