"""Scoring texts by a hashed maximum-entropy language model with class-factored softmax.

A word's probability is that of its class, given hashed features of the words before it (the last
word, the one before, and both), times that of the word in its class, given the class of the last
word. Classes go by a word's last letters. Words outside the frequent ones share an entry of their
class, which they divide by their counts in the corpus, so every word, seen or not, has a
probability.

Tasks run gradient updates over their own documents, and their weights are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import merging
from sparkmine.llm.words import in_batches, mix, split
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

CLASSES = 32
BUCKETS = 1 << 14
#: Frequent words with an entry of their own, and words whose counts every task holds.
HEAD_WORDS = 8192
KNOWN_WORDS = 1 << 19
BATCH_TOKENS = 1 << 15
#: The code of the token that ends each text.
END = np.uint64(0x5EED_0000_0000_0020)


@dataclass
class Tokens:
    """The tokens of a block: words with A-Z in lower case, and an end for each text."""

    code: np.ndarray
    row: np.ndarray
    n_docs: int

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        words = split(data, offsets, lower=True)
        last = data[words.last - 1].astype(np.uint64) | np.uint64(0x20)
        before = data[np.maximum(words.last - 2, words.first)].astype(np.uint64) | np.uint64(0x20)
        group = mix(last * np.uint64(256) + before, 1) % np.uint64(CLASSES)
        code = words.code // np.uint64(CLASSES) * np.uint64(CLASSES) + group
        return cls(np.insert(code, words.bounds[1:], END), np.insert(words.row, words.bounds[1:], np.arange(words.n_docs)), words.n_docs)

    def before(self, steps: int) -> np.ndarray:
        """The token `steps` places earlier in the same text, or 0."""
        out = np.zeros(len(self.code), np.uint64)
        same = self.row[steps:] == self.row[:-steps]
        out[steps:][same] = self.code[:-steps][same]
        return out

    def features(self) -> np.ndarray:
        """Buckets of the last word, the word before it, and both."""
        one, two = self.before(1), self.before(2)
        return np.stack([(mix(x, k) % np.uint64(BUCKETS)).astype(np.int64) for k, x in enumerate((one, two, mix(one, 4) ^ two), 5)])


def class_of(code: np.ndarray) -> np.ndarray:
    return (code % np.uint64(CLASSES)).astype(np.int64)


@dataclass
class LanguageModel:
    """Weights of features for classes, log probabilities of entries, and corpus counts.

    ``known`` and ``count`` are the most frequent words, by code; ``entry`` is a word's place in
    ``words[last class, entry]``, where the last `CLASSES` entries are for all other words of a
    class.
    """

    known: np.ndarray
    count: np.ndarray
    entry: np.ndarray
    tail_total: np.ndarray
    bias: np.ndarray
    weights: np.ndarray | None = None
    words: np.ndarray | None = None

    def class_scores(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Log probabilities of all classes."""
        x = weights[features[0]]
        x += weights[features[1]]
        x += weights[features[2]]
        x += self.bias
        x -= x.max(1, keepdims=True)
        return x - np.log(np.exp(x).sum(1, keepdims=True))

    def look_up(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and entry of each token; -1 for the count of a word that isn't held."""
        some, back = np.unique(code, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, some), max(0, len(self.known) - 1))
        held = self.known[place] == some if len(self.known) else np.zeros(len(some), bool)
        tail = self.words_total() + class_of(some)
        if not len(self.known):
            return np.full(len(code), -1), tail[back]
        return np.where(held, self.count[place], -1)[back], np.where(held & (self.entry[place] >= 0), self.entry[place], tail)[back]

    def words_total(self) -> int:
        return int(self.entry.max(initial=-1)) + 1

    def train(self, state: np.ndarray, tokens: Tokens) -> None:
        """Gradient updates of the feature weights, and counts of entries by last class."""
        size = BUCKETS * CLASSES
        # Updates work in 32 bits, sums over tasks in 64.
        weights = state[:size].astype(np.float32).reshape(BUCKETS, CLASSES)
        features, target = tokens.features(), class_of(tokens.code)
        for at in range(0, len(target), BATCH_TOKENS):
            part, y = features[:, at : at + BATCH_TOKENS], target[at : at + BATCH_TOKENS]
            error = np.exp(self.class_scores(part, weights))
            error[np.arange(len(y)), y] -= 1
            by_class = np.ascontiguousarray(error.T, np.float64)
            for feature in part:
                total = np.stack([np.bincount(feature, x, BUCKETS) for x in by_class], 1)
                total /= (np.bincount(feature, minlength=BUCKETS) + 4)[:, None]
                weights -= total
        state[:size] = weights.reshape(-1)
        entries = self.words_total() + CLASSES
        cell = class_of(tokens.before(1)) * entries + self.look_up(tokens.code)[1]
        state[size:-1] += np.bincount(cell, minlength=CLASSES * entries)
        state[-1] = 1  # one more task whose weights are averaged

    def finish(self, state: np.ndarray, classes: np.ndarray, rounds: int = 20) -> None:
        """Take the average weights, and fit the entries of each class to their counts."""
        size = BUCKETS * CLASSES
        self.weights = (state[:size] / max(1, state[-1])).reshape(BUCKETS, CLASSES).astype(np.float32)
        count = state[size:-1].reshape(CLASSES, -1)
        group = np.zeros((len(classes), CLASSES))
        group[np.arange(len(classes)), classes] = 1
        x = np.tile(np.log(count.sum(0) + 0.5), (CLASSES, 1))
        normal = lambda x: x - np.log(np.exp(x) @ group)[:, classes]
        for _ in range(rounds):
            expected = (count @ group)[:, classes] * np.exp(normal(x))
            x += (count - expected) / (np.maximum(count, expected) + 5)
        self.words = normal(x) / np.log(10)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``code, n``: how often each token occurs in ``docs(text)``."""

    def block(rows, data, offsets):
        code, n = np.unique(Tokens.of(data, offsets).code, return_counts=True)
        return pa.record_batch([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])

    return docs.select("text").mapInArrow(in_batches(block), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Train on all of ``docs(text)``, whose token counts are given.

    Only words up to `KNOWN_WORDS`, the weights and the entries reach the driver.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    above, least = 0, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        above += r["count"]
        if above > KNOWN_WORDS:
            break
        least = r["level"]
    known = counts.where(level >= least if least is not None else F.lit(False)).toArrow()
    code, count = known.column("code").to_numpy().view(np.uint64), known.column("n").to_numpy()
    order = np.argsort(code)
    code, count = code[order], count[order]
    head = np.lexsort((code, -count))[:HEAD_WORDS]
    entry = np.full(len(code), -1)
    entry[head] = np.arange(len(head))

    group = F.pmod("code", F.lit(CLASSES))
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in counts.groupBy(group.alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        total[r.k], distinct[r.k] = r.n, r.v
    in_head = class_of(code[head])
    tail = total - np.bincount(in_head, weights=count[head], minlength=CLASSES) + distinct - np.bincount(in_head, minlength=CLASSES) + 1
    model = LanguageModel(code, count, entry, tail, np.log((total + 1) / (total + 1).sum()).astype(np.float32))

    held = docs.sparkSession.sparkContext.broadcast(model)
    size = CLASSES * (BUCKETS + len(head) + CLASSES) + 1
    state = merging.add_up(docs.select("text"), lambda: np.zeros(size), lambda state, _, data, offsets: held.value.train(state, Tokens.of(data, offsets)))
    model.finish(state, np.concatenate([in_head, np.arange(CLASSES)]))
    return model


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs(doc_id, text)``.

    ``score`` is the model's log10 probability of the whole text with its end, ``base_score``
    that of a unigram model with one added to each count. Null and empty texts are their end
    alone. ``n_known`` tokens occur in `counts`, of ``train_tokens`` in all. Repeated rows each
    keep a row; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def block(rows, data, offsets):
        tokens, m = Tokens.of(data, offsets), held.value
        group = class_of(tokens.code)
        count, entry = m.look_up(tokens.code)
        features = tokens.features()
        score = m.words[class_of(tokens.before(1)), entry]
        for at in range(0, len(group), BATCH_TOKENS):
            y = group[at : at + BATCH_TOKENS]
            score[at : at + len(y)] += m.class_scores(features[:, at : at + BATCH_TOKENS], m.weights)[np.arange(len(y)), y] / np.log(10)
        seen = np.log10(np.maximum(count, 0) + 1)
        score += np.where(entry >= m.words_total(), seen - np.log10(m.tail_total[group]), 0)
        total = lambda x: np.bincount(tokens.row, weights=x, minlength=tokens.n_docs)
        rare = np.flatnonzero(count < 0)
        ends = np.searchsorted(tokens.row[rare], np.arange(tokens.n_docs + 1))
        return pa.record_batch([
            rows.column("doc_id"), pa.array(total(None).astype(np.int64)), pa.array(total(count > 0).astype(np.int64)), pa.array(total(seen)), pa.array(total(score)),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens.code[rare].view(np.int64)))], ["doc_id", "n_tokens", "n_known", "seen", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(in_batches(block), f"doc_id {kind}, n_tokens long, n_known long, seen double, score double, rare array<long>")
    parts = persist_result(parts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = parts.select("row", F.explode("rare").alias("code")).join(counts, "code")
    rare = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_seen"))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    more = F.coalesce("more_seen", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("seen") + more - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"), (F.col("score") + more).alias("score"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is, by models of six sevenths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    train = docs.where(~_held_out(F.col("doc_id")))
    counts = persist_result(count_tokens(train), "token-counts")
    scored = score_texts(docs, fit(train, counts), counts)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
