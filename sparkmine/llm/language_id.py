"""Language identification by averaged subword embeddings and a linear softmax.

A document's vector is the mean of the embeddings of its hashed three-byte subwords, and a linear
layer turns it into scores. Since both are linear, scoring adds up one small row of numbers for
each subword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.words import in_batches, lower_ascii
from sparkmine.sources.tables import read_table

BUCKETS_LOG2 = 14
#: The bucket of runs without a letter, which say nothing of the language.
BLANK = 1 << BUCKETS_LOG2
UNKNOWN = "und"
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


@dataclass
class LanguageModel:
    """`weights` maps subwords to languages; documents that score under `least_score` are rejected."""

    languages: list[str]
    weights: np.ndarray
    least_score: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each language for each document of a block."""
        code = _subwords(data)
        first = np.minimum(offsets[:-1], len(code))
        end = np.maximum(offsets[1:] - 2, first)

        def total(x: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)])
            return sums[end] - sums[first]

        logits = np.stack([total(self.weights[code, k]) for k in range(len(self.languages))], 1)
        return _softmax(logits / np.maximum(total(code != BLANK), 1)[:, None])

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and whether it is accepted, for each document."""
        scores = self.scores(data, offsets)
        best, top = scores.argmax(1), scores.max(1)
        flat = data.tobytes()
        ascii_letters = np.concatenate([[0], np.cumsum((_LETTER & (np.arange(256) < 0x80))[data])])
        lettered = np.diff(ascii_letters[offsets]) > 0
        for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
            lettered[i] = any(c.isalpha() for c in flat[offsets[i] : offsets[i + 1]].decode())
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
        return names, np.where(lettered, top, 0.0), lettered & (top >= self.least_score)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _subwords(data: np.ndarray) -> np.ndarray:
    """Buckets of all runs of three bytes, A-Z in lower case and what is no letter as a space."""
    if len(data) < 3:
        return np.empty(0, np.int64)
    x = np.where(_LETTER[data], lower_ascii(data), np.uint8(0x20)).astype(np.uint32)
    code = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA6B)) ^ (x[2:] * np.uint32(0xC2B2AE35))
    bucket = ((code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKETS_LOG2)).astype(np.int64)
    bucket[(x[:-2] | x[1:-1] | x[2:]) == 0x20] = BLANK
    return bucket


def fit_language_model(labelled: DataFrame, per_language: int = 600, dimensions: int = 16, epochs: int = 12, rejected_share: float = 0.001) -> LanguageModel:
    """Train on ``labelled(text, lang)``, at most `per_language` documents of each language.

    The sample is drawn by a hash of the text; whole texts are used, as counts of hashed
    subwords. A fifth of it is held back to set the scale of the scores and the score under which
    documents are rejected, so that `rejected_share` of rightly labelled ones would be. Null
    languages, and texts that are null or have no letters, are left out.
    """
    code = F.shiftrightunsigned(F.xxhash64("text"), 1)
    labelled = labelled.select("lang", "text", code.alias("code")).where("lang is not null and text rlike '\\\\p{L}'")
    # Levels of the codes, each about 4 percent wider than the one before, are few enough to add up in order.
    labelled = labelled.withColumn("level", F.floor(F.log2(F.col("code") + F.lit(1.0)) * 16))
    counts = labelled.select("lang", "code", "level").distinct().groupBy("lang", "level").count()
    so_far = F.sum("count").over(Window.partitionBy("lang").orderBy("level"))
    last = counts.withColumn("so_far", so_far).where(F.col("so_far") <= per_language).groupBy("lang").agg(F.max("level").alias("last"))
    # One row for each language, of which the model itself holds a column.
    sample = labelled.join(F.broadcast(last), "lang").where("level <= last").dropDuplicates(["lang", "code"])

    def count(rows, data, offsets):
        out = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            code = _subwords(data[a:b])
            bucket, n = np.unique(code[code != BLANK], return_counts=True)
            out.append(np.stack([bucket, n]).astype(np.int32).tobytes())
        return pa.record_batch([rows.column("lang"), pa.array(out, pa.binary())], ["lang", "counts"])

    rows = sorted((r.lang, bytes(r.counts)) for r in sample.mapInArrow(in_batches(count), "lang string, counts binary").collect() if r.counts)
    if not rows:
        return LanguageModel([UNKNOWN], np.zeros((BLANK + 1, 1), np.float32), 0.0)
    languages = sorted({lang for lang, _ in rows})
    draw = np.random.default_rng(0)
    bags = [np.frombuffer(x, np.int32).reshape(2, -1) for _, x in rows]
    target = np.array([languages.index(lang) for lang, _ in rows])
    order = draw.permutation(len(rows))
    held_back, train = order[: len(rows) // 5], order[len(rows) // 5 :]
    vectors = draw.normal(0, 0.1, (BLANK + 1, dimensions))
    layer = np.zeros((dimensions, len(languages)))
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in draw.permutation(train):
            bucket, share = bags[i][0], bags[i][1] / max(1, bags[i][1].sum())
            hidden = share @ vectors[bucket]
            error = _softmax(hidden @ layer)
            error[target[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            vectors[bucket] -= rate * 20 * share[:, None] * back
    vectors[BLANK] = 0
    weights = vectors @ layer
    logits = np.array([x[1] @ weights[x[0]] / max(1, x[1].sum()) for x in (bags[i] for i in held_back)]).reshape(-1, len(languages))
    scales = np.geomspace(0.25, 64, 33)
    truth = target[held_back]
    fit = [np.log(_softmax(logits * s)[np.arange(len(truth)), truth] + 1e-9).mean() if len(truth) else 0 for s in scales]
    scale = scales[int(np.argmax(fit))]
    top = _softmax(logits * scale)[np.arange(len(truth)), truth]
    least = float(np.quantile(top, rejected_share)) if len(top) else 0.0
    return LanguageModel(languages, (weights * scale).astype(np.float32), min(least, 0.5))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each row of ``docs(doc_id, text)``.

    Texts that are null, empty or without letters get ``und`` and the score 0, and are not
    accepted. Whole texts are scored; repeated rows each keep a row; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def block(rows, data, offsets):
        names, score, accepted = held.value.predict(data, offsets)
        return pa.record_batch([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(in_batches(block), f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of `docs`, all columns kept, whose language the model accepts."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(in_batches(lambda rows, data, offsets: rows.filter(pa.array(held.value.predict(data, offsets)[2]))), docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
