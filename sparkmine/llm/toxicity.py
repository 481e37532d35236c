"""Toxicity by a weighted pattern grammar over clauses.

Small finite-state transducers read a clause word by word: one finds insults, one threats, and
others notice a target, a negation or reported speech, which change the weight of what follows.
They are composed into one transducer, and a document is judged by its clauses' weights and not by
single words. The insults and threats themselves, whole words or beginnings of words, are learned
from labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.membership import mark_possible
from sparkmine.llm.words import Words, in_batches, split
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

#: Bytes of the word beginnings that are learned beside whole words.
PREFIX_BYTES = (5, 7, 9)
_NOT_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_CLAUSE_END = np.isin(np.arange(256), list(b".!?;:\n"))

#: Function words of English, German, French and Spanish that the grammar knows.
GRAMMAR_WORDS = {
    "threat": "kill hurt destroy burn shoot töten umbringen tuer frapper matar golpear",
    "target": "you your yours he she they them du dich dein ihr sie tu te toi ton vous ustedes tú usted",
    "negation": "not no never isn aren wasn nicht kein keine nie pas jamais nunca jamás",
    "report": "said says called reported quoted wrote sagte schrieb nannte dit écrit dijo escribió llamó",
}


class Transducer:
    """``arcs[state][symbol] = (next state, weight)``; other symbols stay put and weigh 0.

    A weight is added to the score of a toxic word read by the same step or, with ``carried``,
    to all toxic words read while the state lasts.
    """

    def __init__(self, arcs: dict, carried: dict | None = None, start: object = 0):
        self.arcs, self.carried, self.start = arcs, carried or {}, start

    def step(self, state, symbol: str):
        return self.arcs.get(state, {}).get(symbol, (state, 0.0))

    def compose(self, other: Transducer) -> Transducer:
        """The transducer that reads a clause with both and adds their weights."""
        symbols = {s for t in (self, other) for arcs in t.arcs.values() for s in arcs}
        start = (self.start, other.start)
        arcs: dict = {}
        carried: dict = {}
        todo = [start]
        while todo:
            a, b = state = todo.pop()
            if state in arcs:
                continue
            carried[state] = self.carried.get(a, 0.0) + other.carried.get(b, 0.0)
            arcs[state] = {}
            for symbol in symbols:
                (x, u), (y, v) = self.step(a, symbol), other.step(b, symbol)
                arcs[state][symbol] = ((x, y), u + v)
                todo.append((x, y))
        return Transducer(arcs, carried, start)


def _fading(symbol: str, weight: float, words: int) -> Transducer:
    """Adds `weight` to toxic words within `words` words after `symbol`."""
    arcs = {k: {symbol: (1, 0.0), "other": ((k + 1) % (words + 1) if k else 0, 0.0)} for k in range(words + 1)}
    return Transducer(arcs, {k: weight for k in range(1, words + 1)})


def grammar() -> Transducer:
    """Insults and threats, heavier at a target, lighter when negated or reported."""
    insult = Transducer({0: {"insult": (0, 0.0)}})
    # The target can stand before the threat or after it.
    threat = Transducer({0: {"target": (1, 0.0), "threat": (2, 0.0)}, 1: {"threat": (1, 1.0)}, 2: {"target": (1, 1.0)}})
    parts = [threat, _fading("target", 0.5, 4), _fading("negation", -1.0, 3), Transducer({0: {"report": (1, 0.0)}}, {1: -0.7})]
    for part in parts:
        insult = insult.compose(part)
    return insult


@dataclass
class ToxicityModel:
    """Codes and weights of learned terms, and a logistic curve over a document's clauses."""

    codes: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def __post_init__(self):
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.codes >> np.uint64(48)).astype(np.int64)] = True
        self.grammar = grammar()
        self.symbols: dict[int, str] = {}
        for symbol, words in GRAMMAR_WORDS.items():
            data = np.frombuffer(words.encode(), np.uint8)
            self.symbols |= dict.fromkeys(split(data, np.array([0, len(data)])).code.tolist(), symbol)
        self.threats = np.array([code for code, symbol in self.symbols.items() if symbol == "threat"], np.uint64)

    def clauses(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The heaviest clause and the sum over clauses, for each document of a block."""
        words = split(data, offsets, _NOT_LETTER, lower=True)
        weight = np.zeros(len(words.code))
        for code in _terms(words):
            at = np.flatnonzero(self.maybe[(code >> np.uint64(48)).astype(np.int64)])
            place = np.minimum(np.searchsorted(self.codes, code[at]), max(0, len(self.codes) - 1))
            known = self.codes[place] == code[at] if len(self.codes) else np.zeros(len(at), bool)
            np.maximum.at(weight, at[known], self.weights[place[known]])
        out = np.zeros((words.n_docs, 2))
        toxic = np.flatnonzero((weight > 0) | np.isin(words.code, self.threats))
        if not len(toxic):
            return out
        ends = np.concatenate([[0], np.cumsum(_CLAUSE_END[data])])
        clause = ends[words.first] + words.row
        for c in np.unique(clause[toxic]):
            a, b = np.searchsorted(clause, [c, c + 1])
            score = self.read(words.code[a:b].tolist(), weight[a:b].tolist())
            row = words.row[a]
            out[row] = max(out[row, 0], score), out[row, 1] + score
        return out

    def read(self, codes: list[int], weights: list[float]) -> float:
        """The weight that the grammar gives a clause."""
        state, total = self.grammar.start, 0.0
        for code, weight in zip(codes, weights):
            symbol = self.symbols.get(code, "insult" if weight else "other")
            state, more = self.grammar.step(state, symbol)
            if weight or more:
                total += max(0.0, weight + more + self.grammar.carried[state])
        return total

    def score(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(clauses) @ self.curve))


def _features(clauses: np.ndarray) -> np.ndarray:
    total = np.log1p(clauses[:, 1])  # a few weak clauses say less than many, so the curve can bend
    return np.column_stack([np.ones(len(clauses)), clauses[:, 0], total, np.maximum(0, total - 2)])


def _terms(words: Words) -> list[np.ndarray]:
    return [words.code, *[words.prefix(n) for n in PREFIX_BYTES]]


#: The curve without labels: a text without a toxic clause scores 0.02.
UNLABELLED_CURVE = np.array([-4.0, 1, 1, 1])
#: Clauses of two observations that stand beside the labelled documents, a clean and a toxic one.
PRIOR_CLAUSES = np.array([[0.0, 0.0], [5.0, 5.0]])


def fit_toxicity_model(docs: DataFrame, least_documents: int = 4, least_weight: float = 2.0, labels: DataFrame | None = None) -> ToxicityModel:
    """Learn terms and the curve from ``docs(doc_id, text, toxic)``, or from ``docs(doc_id, text)``
    and ``labels(doc_id, toxic)``, which has an id once.

    Terms are those in at least `least_documents` toxic documents of each half of the rows, on
    average, with log odds of at least `least_weight`. The curve is set by how each half, by a
    hash of the ids, reads with the terms of the other one, so it doesn't trust terms more than
    new text bears out. With few labels, few terms are learned.
    Rows without a label are left out. Without labelled rows nothing is learned, and only the
    grammar's threats score above clean texts.

    With ``labels``, only the texts of labelled documents are shuffled, and only once: the curve
    joins what was found in the texts and not the texts themselves.
    """
    docs = docs.select("doc_id", "text", *(["toxic"] if labels is None else [])).withColumn("half", F.pmod(F.xxhash64("doc_id", "text"), F.lit(2)).cast("int"))
    if labels is None:
        docs = docs.where("toxic is not null")
    else:
        # Of known size, few labels are sent to the texts instead of shuffling these.
        labels = persist_result(labels.select("doc_id", "toxic").where("toxic is not null"), "toxicity-labels")
        docs = mark_possible(docs, labels, "doc_id").where("possible").drop("possible")
    labelled = docs if labels is None else docs.join(labels, "doc_id")
    counts = [f"{kind}_{half}" for half in (0, 1) for kind in ("good", "bad")]

    def count(rows, data, offsets):
        words = split(data, offsets, _NOT_LETTER, lower=True)
        side = 2 * rows.column("half").to_numpy() + (rows.column("toxic").to_numpy() > 0)
        code, row = np.concatenate(_terms(words)), np.tile(words.row, 1 + len(PREFIX_BYTES))
        order = np.lexsort((row, code))
        code, row = code[order], row[order]
        new = np.ones(len(code), bool)
        new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
        term, group = np.unique(code[new], return_inverse=True)
        found = np.bincount(4 * group + side[row[new]], minlength=4 * len(term)).astype(np.int64).reshape(-1, 4)
        return pa.record_batch([pa.array(term.view(np.int64)), *map(pa.array, found.T.copy())], ["term", *counts])

    sizes = {(r.half, r.bad): r["count"] for r in labelled.groupBy("half", (F.col("toxic") > 0).alias("bad")).count().collect()}
    if not sizes:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), UNLABELLED_CURVE)

    def weight(halves: tuple[int, ...]) -> Column:
        """The log odds of a term in the given halves; null if it isn't learned from them."""
        bad, good = (sum((F.col(f"{kind}_{h}") for h in halves), F.lit(0)) for kind in ("bad", "good"))
        n_bad, n_good = (sum(sizes.get((h, kind), 0) for h in halves) for kind in (True, False))
        odds = F.log((bad + 0.5) / (n_bad + 1)) - F.log((good + 0.5) / (n_good + 1))
        return F.when((bad >= least_documents * len(halves)) & (odds >= least_weight), odds)

    terms = labelled.mapInArrow(in_batches(count), "term long, " + ", ".join(f"{c} long" for c in counts)).where("term <> 0")
    terms = terms.groupBy("term").agg(*[F.sum(c).alias(c) for c in counts])
    learned = terms.select("term", weight((0,)).alias("first"), weight((1,)).alias("second"), weight((0, 1)).alias("all"))
    learned = learned.where("coalesce(first, second, all) is not null").toArrow().sort_by("term")

    def model(name: str) -> ToxicityModel:
        known = learned.filter(learned.column(name).is_valid())
        code, weights = known.column("term").to_numpy().view(np.uint64), known.column(name).to_numpy()
        order = np.argsort(code)
        return ToxicityModel(code[order], weights[order], UNLABELLED_CURVE)

    fitted = model("all")
    fitted.curve = _fit_curve([(docs.where(F.col("half") == half), model(other)) for half, other in ((0, "second"), (1, "first"))], labels)
    return fitted


def _fit_curve(parts: list[tuple[DataFrame, ToxicityModel]], labels: DataFrame | None) -> np.ndarray:
    """The logistic curve over the clauses of labelled rows, each part read with its own model.

    Terms can part toxic from clean rows without an error, and then no finite curve fits best. The
    penalty and the prior observations keep it finite. A toxic clause never lowers the score.
    """
    names = ["heaviest", "total", "beyond"]
    key = "toxic" if labels is None else "doc_id"

    def reader(model: ToxicityModel):
        held = parts[0][0].sparkSession.sparkContext.broadcast(model)

        def read(rows, data, offsets):
            x = _features(held.value.clauses(data, offsets))[:, 1:]
            return pa.record_batch([*map(pa.array, x.T.copy()), rows.column(key)], [*names, key])

        return in_batches(read)

    schema = ", ".join(f"{c} double" for c in [*names, "toxic"])
    prior = [(*map(float, x), float(k)) for k, x in enumerate(_features(PRIOR_CLAUSES)[:, 1:])]
    rows = parts[0][0].sparkSession.createDataFrame(prior, schema)
    for docs, model in parts:
        found = docs.select("text", key).mapInArrow(reader(model), ", ".join(f"{c} double" for c in names) + f", {key} {docs.schema[key].dataType.simpleString()}")
        found = found if labels is None else found.join(labels, "doc_id")
        rows = rows.unionByName(found.select(*names, (F.col("toxic") > 0).cast("double").alias("toxic")))
    # Most documents have no toxic clause, so equal rows are counted and few remain.
    counted = persist_result(rows.groupBy(*names, "toxic").agg(F.count("*").cast("double").alias("n")), "toxic-clauses")
    curve = LogisticRegression(labelCol="toxic", weightCol="n", regParam=1e-4, lowerBoundsOnCoefficients=Matrices.dense(1, 3, [0.0] * 3))
    line = curve.fit(VectorAssembler(inputCols=names, outputCol="features").transform(counted))
    return np.array([line.intercept, *line.coefficients.toArray()])


def document_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` with each labelled id once; an id is toxic if any of its labels is."""
    return labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int | None = None) -> DataFrame:
    """``doc_id, text, toxic`` of all labelled documents or, if `max_labelled` is given, of up to
    so many, drawn by a hash of the id."""
    labels = document_labels(labels)
    if max_labelled is not None:
        labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return docs.select("doc_id", "text").join(labels, "doc_id")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, heaviest_clause`` for each row of ``docs(doc_id, text)``.

    ``score`` is between 0 and 1, the higher the likelier toxic; null and empty texts get that of
    a text without a toxic clause. Repeated rows each keep a row; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def block(rows, data, offsets):
        clauses = held.value.clauses(data, offsets)
        return pa.record_batch([rows.column("doc_id"), pa.array(held.value.score(clauses)), pa.array(clauses[:, 0])], ["doc_id", "score", "heaviest_clause"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(in_batches(block), f"doc_id {kind}, score double, heaviest_clause double")


def _fifth(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity_model(docs, labels=document_labels(labels.where(~_fifth(F.col("doc_id")))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", _fifth(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "heaviest_clause")
