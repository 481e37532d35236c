"""Text operators: tokenising, word counts, letter statistics, vocabularies and relative
frequencies. Tokenising is a regular-expression built-in evaluated in the JVM; counting is a
partially aggregated group-by, so very frequent words never gather in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions.text import LETTERS, char_count, review_tokens, whitespace_words


def tokenize_whitespace(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add lower-cased white-space words (punctuation attached) for rows with non-null text."""
    return df.where(F.col(text).isNotNull()).withColumn(out, whitespace_words(text))


def tokenize_reviews(df: DataFrame, text: str = "reviewText", out: str = "tokens",
                     distinct_out: str = "n_distinct") -> DataFrame:
    """Add review tokens and their distinct count; drop rows without text or tokens."""
    tokens = df.where(F.col(text).isNotNull()).withColumn(out, review_tokens(text))
    return (tokens.where(F.size(out) > 0)
            .withColumn(distinct_out, F.size(F.array_distinct(out)).cast("bigint")))


def word_count(df: DataFrame, tokens: str = "tokens", by: Sequence[str] = ()) -> DataFrame:
    """Total occurrences of each token, in each group of ``by``: columns by, word, count."""
    words = df.select(*by, F.explode(tokens).alias("word"))
    return words.groupBy(*by, "word").agg(F.count("*").alias("count"))


def letter_stats(df: DataFrame, text: str = "text") -> DataFrame:
    """For each ASCII letter a..z, statistics of its per-document count in lower-cased text.

    Each row with non-null text is a document. The 26 counts are computed in one pass and
    reduced by a single global aggregate, then unpivoted to 26 rows:
    letter, total, total_sq, n, mean, stddev (population).
    """
    letters_only = F.regexp_replace(F.lower(F.col(text)), "[^a-z]+", "")
    docs = df.where(F.col(text).isNotNull()).select(letters_only.alias("_t"))
    counts = docs.select(*[char_count("_t", c).alias(f"c_{c}") for c in LETTERS])
    aggs = [F.count("*").alias("n")]
    for c in LETTERS:
        v = F.col(f"c_{c}")
        aggs += [F.sum(v).alias(f"t_{c}"), F.sum(v * v).alias(f"q_{c}"),
                 F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    summary = counts.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("letter"),
                              F.coalesce(F.col(f"t_{c}"), F.lit(0)).cast("bigint").alias("total"),
                              F.coalesce(F.col(f"q_{c}"), F.lit(0)).cast("bigint").alias("total_sq"),
                              F.col("n").alias("n"), F.col(f"m_{c}").alias("mean"),
                              F.col(f"s_{c}").alias("stddev")) for c in LETTERS])
    return summary.select(F.inline(rows))


def top_vocabulary(counts: DataFrame, n_words: int = 1000) -> DataFrame:
    """The ``n_words`` most frequent words by count, ties by word: rank, word, count.

    The limit runs as a bounded top-k (TakeOrderedAndProject); ranking the at most
    ``n_words`` survivors in one task is bounded by ``n_words``.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n_words)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word")))
    return top.select(rank.cast("bigint").alias("rank"), "word", "count")


def top_vocabulary_by(counts: DataFrame, by: Sequence[str], n_words: int = 1000) -> DataFrame:
    """The ``n_words`` most frequent words of each group of ``by``, ties by word: by, word.

    Each task keeps at most ``n_words`` words of a group before the shuffle."""
    order = Window.partitionBy(*by).orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= n_words).select(*by, "word")


def relative_frequency(tokenized: DataFrame, vocabulary: DataFrame,
                       keep: tuple[str, ...] = (), tokens: str = "tokens",
                       n_distinct: str = "n_distinct", by: Sequence[str] = ()) -> DataFrame:
    """Sparse relative frequency of vocabulary words per document.

    One row per (document, vocabulary word present): the ``keep`` columns, word,
    rel_freq = occurrences / distinct tokens of the document (all tokens, not only vocabulary
    ones). The vocabulary is a bounded top-n table and is broadcast; absent words give no row.
    With ``by``, each group of these columns has its own vocabulary, and as their number has no
    bound, nothing is broadcast by force.
    """
    exploded = count_in_reviews(tokenized, tokens).select(*by, *keep, n_distinct, F.inline("words"))
    vocab = vocabulary.select(*by, "word").distinct()
    vocab = vocab if by else F.broadcast(vocab)
    return exploded.join(vocab, [*by, "word"], "left_semi").select(
        *by, *keep, "word", (F.col("_occ") / F.col(n_distinct)).alias("rel_freq"))


def count_in_reviews(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Replace the tokens by ``words``: each distinct token of the row with its occurrences."""
    # Sorted by a generator, which keeps the optimizer from repeating it for each word.
    ordered = tokenized.select("*", F.explode(F.array(F.sort_array(tokens))).alias("_ordered"))
    return ordered.withColumn("words", word_runs(F.col("_ordered"))).drop("_ordered", tokens)


def word_runs(ordered: Column) -> Column:
    """Array of (word, _occ): the runs of equal words in a sorted array, without a shuffle."""
    places = F.when(F.size(ordered) > 0, F.sequence(F.lit(1), F.size(ordered)))
    ends = F.filter(places, lambda i: (i == F.size(ordered))
                    | (F.get(ordered, i - 1) != F.get(ordered, i)))
    return F.transform(F.arrays_zip(ends.alias("end"), F.concat(F.array(F.lit(0)), ends).alias("before")),
                       lambda r: F.struct(F.get(ordered, r["end"] - 1).alias("word"),
                                          (r["end"] - r["before"]).alias("_occ")))


def approx_top_words(df: DataFrame, tokens: str = "tokens", k: int = 1000,
                     max_items_tracked: int = 100_000) -> DataFrame:
    """Approximate top-k tokens with a mergeable frequent-items sketch of bounded size.

    Each task keeps a sketch of at most ``max_items_tracked`` counters; sketches merge after
    the map side, so memory does not grow with the vocabulary. Columns word, est_count.
    """
    words = df.select(F.explode(tokens).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})")
                    .alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("word"),
                                               F.col("count").cast("bigint").alias("est_count"))


def word_summaries(df: DataFrame, by: Sequence[str], tokens: str = "tokens",
                   max_items_tracked: int = 100_000) -> DataFrame:
    """One frequent-items sketch of the tokens of each group of ``by``: by, summary.

    A sketch holds at most ``max_items_tracked`` counters however large its group is, and
    sketches of any groups can be combined later."""
    words = df.select(*by, F.explode(tokens).alias("word"))
    return words.groupBy(*by).agg(F.expr(f"approx_top_k_accumulate(word, {int(max_items_tracked)})").alias("summary"))


def top_words_from_summaries(summaries: DataFrame, by: Sequence[str], k: int = 1000) -> DataFrame:
    """The ``k`` most frequent words of each group of ``by``, from the sketches of
    ``word_summaries`` alone: by, word, est_count."""
    combined = summaries.groupBy(*by).agg(F.expr("approx_top_k_combine(summary)").alias("_all"))
    top = combined.select(*by, F.expr(f"inline(approx_top_k_estimate(_all, {int(k)}))"))
    return top.select(*by, F.col("item").alias("word"), F.col("count").cast("bigint").alias("est_count"))
