import math
import re

from sparkmine.operators import text as tx
from sparkmine.plans import text as tx_plans

# Invented sentences, with odd white space (tab, no-break and ideographic spaces, U+001F,
# zero-width space), case, accents and punctuation.
SENTENCES = [
    (1, "The quick brown fox, the lazy dog."),
    (2, "Burn,\tburn BURN　burn\x1fend"),
    (3, "café CafÉ Kelvin zero​width"),
    (4, ""),
    (5, "   "),
    (6, None),
    (7, "Don't buy #Junk, @Bob's 5-star café: $9.99!"),
]


def docs(spark):
    return spark.createDataFrame(SENTENCES, "doc_id bigint, text string")


def test_whitespace_tokens_match_python_split(spark):
    got = {r["doc_id"]: r["tokens"] for r in tx.tokenize_whitespace(docs(spark), "text").collect()}
    want = {i: t.lower().split() for i, t in SENTENCES if t is not None}
    assert got == want


def test_word_count_sums_to_tokens(spark):
    counts = {r["word"]: r["count"] for r in tx.word_count(
        tx.tokenize_whitespace(docs(spark), "text")).collect()}
    assert counts["burn"] == 3 and counts["burn,"] == 1 and counts["the"] == 2
    assert sum(counts.values()) == sum(len(t.split()) for _, t in SENTENCES if t)


def test_review_tokens_fixture(spark):
    df = spark.createDataFrame([(1.0, "Don't buy #Junk, @Bob's 5-star café: $9.99!", True),
                                (2.0, "rock'nroll", False), (3.0, ":) $", True)],
                               "overall double, reviewText string, verified boolean")
    got = [r["tokens"] for r in tx.tokenize_reviews(df).orderBy("overall").collect()]
    assert got == ["don't buy #junk , @bob's 5-star caf 9 . 99 !".split(), ["rock'nro", "ll"]]


def test_letter_stats_brute_force(spark):
    rows = {r["letter"]: r for r in tx.letter_stats(docs(spark), "text").collect()}
    texts = [t.lower() for _, t in SENTENCES if t is not None]
    assert len(rows) == 26
    for letter in "aeknz":
        counts = [t.count(letter) for t in texts]
        n = len(counts)
        mean = sum(counts) / n
        sd = math.sqrt(sum((c - mean) ** 2 for c in counts) / n)
        r = rows[letter]
        assert (r["total"], r["total_sq"], r["n"]) == (sum(counts), sum(c * c for c in counts), n)
        assert math.isclose(r["mean"], mean) and math.isclose(r["stddev"], sd, abs_tol=1e-12)


def test_letter_stats_no_documents(spark):
    empty = docs(spark).where("false")
    rows = tx.letter_stats(empty, "text").collect()
    assert len(rows) == 26 and all(r["n"] == 0 and r["total"] == 0 and r["mean"] is None
                                   for r in rows)


def test_vocabulary_ties_and_relative_frequency(spark):
    df = spark.createDataFrame([(1, 5.0, True, "good good good"), (2, 4.0, False, "good fit !"),
                                (3, 1.0, True, "bad fit")],
                               "rid long, overall double, verified boolean, reviewText string")
    tok = tx.tokenize_reviews(df)
    vocab = tx.top_vocabulary(tx.word_count(tok), 2)
    assert [(r["rank"], r["word"], r["count"]) for r in vocab.collect()] == [
        (1, "good", 4), (2, "fit", 2)]
    freq = {(r["rid"], r["word"]): r["rel_freq"]
            for r in tx.relative_frequency(tok, vocab, keep=("rid",)).collect()}
    assert freq == {(1, "good"): 3.0, (2, "good"): 1 / 3, (2, "fit"): 1 / 3, (3, "fit"): 0.5}


def test_approx_top_words_within_bound(spark):
    words = [f"w{i}" for i in range(50) for _ in range(50 - i)]
    text = " ".join(words)
    df = spark.createDataFrame([(1.0, text, True)], "overall double, reviewText string, verified boolean")
    tok = tx.tokenize_reviews(df)
    got = {r["word"]: r["est_count"] for r in tx.approx_top_words(tok, k=10).collect()}
    assert set(got) == {f"w{i}" for i in range(10)}
    assert all(abs(got[f"w{i}"] - (50 - i)) <= 1 for i in range(10))
    assert re.fullmatch(r"w\d+", next(iter(got)))


def test_monthly_top_words_within_bound(spark, sf001):
    """Counts from daily summaries stay within 0.0001 of a month's tokens of the exact ones."""
    dated = tx_plans.text_reviews(spark, sf001, "unixReviewTime")
    words = tx.tokenize_reviews(dated, "reviewText").selectExpr("trunc(timestamp_seconds(unixReviewTime), 'month') as month", "explode(tokens) as word")
    exact, got = {}, {}
    for r in words.where("month is not null").groupBy("month", "word").count().collect():
        exact.setdefault(r["month"], {})[r["word"]] = r["count"]
    for r in tx_plans.top_words_by_month(spark, sf001).collect():
        got.setdefault(r["month"], {})[r["word"]] = r["est_count"]
    assert got.keys() == exact.keys()
    for month, counts in exact.items():
        slack, cut = 0.0001 * sum(counts.values()), sorted(counts.values(), reverse=True)[999] if len(counts) >= 1000 else 0
        assert len(got[month]) <= 1000 and all(w in got[month] for w, c in counts.items() if c >= cut + slack)
        assert all(counts[w] >= cut - slack and abs(n - counts[w]) <= slack for w, n in got[month].items())
