"""Document quality: fixed rules, then an isolation forest over the statistics behind them.

Random splits isolate unusual documents in few steps. The forest learns what good documents look
like from labelled rows, and labelled rows also set the path length under which one is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.words import WHITE_SPACE, in_batches, mix, split
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIRST_BYTE = np.array([b & 0xC0 != 0x80 for b in range(256)])
_NEW_LINE = np.arange(256) == 0x0A


def rule_statistics(docs: DataFrame, repeat_words: int = 5) -> DataFrame:
    """``doc_id`` and `STATISTICS` for each row of ``docs(doc_id, text)``.

    ``word_chars`` counts the code points of words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in runs of `repeat_words` words that occur twice or more in the
    text. All are 0 for null and empty texts.
    """

    def block(rows, data, offsets):
        words = split(data, offsets)

        def total(flag: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flag[data])])[offsets])

        lines = split(data, offsets, _NEW_LINE)
        wordy = np.searchsorted(words.first, lines.last) > np.searchsorted(words.first, lines.first)
        line, row = lines.code[wordy], lines.row[wordy]
        fresh = np.unique(mix(line, 1) ^ mix(row.astype(np.uint64), 2), return_index=True)[1]
        n_lines = np.bincount(row, minlength=words.n_docs)

        start, window = words.windows(repeat_words)
        _, group, count = np.unique(mix(window, 1) ^ mix(words.row[start].astype(np.uint64), 2), return_inverse=True, return_counts=True)
        again = start[count[group] > 1]
        change = np.bincount(again, minlength=len(words.code) + 1) - np.bincount(again + repeat_words, minlength=len(words.code) + 1)
        repeated = np.cumsum(change[:-1]) > 0
        columns = [words.count(), total(_FIRST_BYTE & ~WHITE_SPACE), total(_SYMBOL), n_lines - np.bincount(row[fresh], minlength=words.n_docs), np.bincount(words.row[repeated], minlength=words.n_docs), n_lines]
        return pa.record_batch([rows.column("doc_id"), *[pa.array(c.astype(np.int64)) for c in columns]], ["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(in_batches(block), f"doc_id {kind}, " + ", ".join(f"{c} long" for c in STATISTICS))


#: Steps in which rates are measured, so that rows of equal rates can be counted together.
_RATE_STEPS = 256


def _rates(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Statistics that do not depend on a document's length, in whole steps."""
    words, chars, symbols, dup_lines, repeats, lines = (rows.column(c).to_numpy().astype(float) for c in STATISTICS)
    rates = np.stack([np.log2(np.maximum(chars, 1) / np.maximum(words, 1)), np.sqrt(symbols / np.maximum(chars, 1)), np.sqrt(dup_lines / np.maximum(lines, 1)), np.sqrt(repeats / np.maximum(words, 1))], 1)
    return np.round(rates * _RATE_STEPS) / _RATE_STEPS


@dataclass
class IsolationForest:
    """Trees of random splits; ``trees`` holds (feature, cut, left child, path length) arrays.

    Cuts are drawn from the whole cell of a node and not only from where its rows lie, so that
    regions without rows are cut off early. All rows count in every tree, as shares of `SIZE`.
    """

    #: A part with less than two rows of so many is not split further.
    SIZE = 1024

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    typical: float

    @classmethod
    def fit(cls, x: np.ndarray, count: np.ndarray, low: np.ndarray, high: np.ndarray, n_trees: int = 100, seed: int = 0) -> IsolationForest:
        """Learn from distinct rows `x`, each occurring `count` times, in the box from `low` to `high`."""
        draw = np.random.default_rng(seed)
        depth = 2 * int(np.ceil(np.log2(cls.SIZE)))
        share = count * (cls.SIZE / count.sum())
        usable = np.flatnonzero(high > low)
        trees = []
        for _ in range(n_trees):
            nodes: list[list] = [[0, 0.0, 0, 0.0]]
            todo = [(0, np.arange(len(x)), 0, low, high)]
            while todo:
                k, part, level, a, b = todo.pop()
                size = share[part].sum()
                if level >= depth or size < 2 or not len(usable):
                    nodes[k] = [0, 0.0, 0, level + _average_path(size)]
                    continue
                f = int(draw.choice(usable))
                at = draw.uniform(a[f], b[f])
                nodes[k] = [f, at, len(nodes), 0.0]
                below = x[part, f] <= at
                todo += [(len(nodes), part[below], level + 1, a, np.where(np.arange(len(b)) == f, at, b)),
                         (len(nodes) + 1, part[~below], level + 1, np.where(np.arange(len(a)) == f, at, a), b)]
                nodes += [[0, 0.0, 0, 0.0], [0, 0.0, 0, 0.0]]
            f, at, child, length = zip(*nodes)
            trees.append((np.array(f), np.array(at), np.array(child), np.array(length)))
        return cls(trees, _average_path(cls.SIZE))

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter the mean path, the higher."""
        total = np.zeros(len(x))
        for f, at, child, length in self.trees:
            node = np.zeros(len(x), np.int64)
            while (inner := child[node] > 0).any():
                k = node[inner]
                node[inner] = child[k] + (x[inner, f[k]] > at[k])
            total += length[node]
        return 2 ** (-total / len(self.trees) / max(self.typical, 1e-9))


def _average_path(n: float) -> float:
    """Mean steps of an unsuccessful search in a random tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _labelled_rates(statistics: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rates of all labelled rows, with the number of good and of bad rows that have them."""
    names = ["length", "symbols", "lines", "repeats"]

    def read(batches):
        for rows in batches:
            yield pa.record_batch([*map(pa.array, _rates(rows).T.copy()), rows.column("quality").cast(pa.int32())], [*names, "quality"])

    rates = statistics.join(labels, "doc_id").mapInArrow(read, ", ".join(f"{c} double" for c in names) + ", quality int")
    good = F.count_if(F.col("quality") == 1)
    counted = rates.groupBy(*names).agg(good.alias("good"), (F.count("*") - good).alias("bad")).orderBy(*names).toArrow()
    return np.stack([counted.column(c).to_numpy() for c in names], 1), counted.column("good").to_numpy(), counted.column("bad").to_numpy()


def _quantiles(x: np.ndarray, count: np.ndarray, at: tuple[float, ...]) -> list[np.ndarray]:
    """Quantiles of each column of distinct rows `x` that occur `count` times."""
    out = np.empty((len(at), x.shape[1]))
    for k, column in enumerate(x.T):
        order = np.argsort(column)
        total = np.cumsum(count[order])
        out[:, k] = column[order][np.searchsorted(total, np.array(at) * total[-1])]
    return list(out)


def judge(statistics: DataFrame, labels: DataFrame, lost_share: float = 0.002) -> DataFrame:
    """`statistics` with ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed`` rows have under 10 words, or over a fifth of them in repeated runs. The
    others are kept if their anomaly is at most the threshold that best parts good from bad rows
    of ``labels(doc_id, quality)`` while dropping at most `lost_share` of the good. Forest and
    threshold come from all labelled rows. Without good labelled rows, the base rules decide
    alone. Null statistics don't occur.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    statistics = statistics.withColumn("base_failed", failed)
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    x, good, bad = _labelled_rates(statistics.where("not base_failed"), labels)
    if not good.any():
        return statistics.withColumn("anomaly", F.lit(0.0)).withColumn("kept", ~F.col("base_failed"))
    forest = IsolationForest.fit(x[good > 0], good[good > 0], *_quantiles(x, good + bad, (0.001, 0.999)))
    score = forest.anomaly(x)
    cuts, place = np.unique(np.append(score, 1.0), return_inverse=True)
    lost, caught = (1 - np.cumsum(np.bincount(place[:-1], count, len(cuts))) / max(1, count.sum()) for count in (good, bad))
    threshold = float(cuts[np.argmax(np.where(lost <= lost_share, caught - lost, -1))])
    held = statistics.sparkSession.sparkContext.broadcast(forest)

    def block(batches):
        for rows in batches:
            anomaly = held.value.anomaly(_rates(rows))
            kept = ~rows.column("base_failed").to_numpy(zero_copy_only=False) & (anomaly <= threshold)
            yield rows.append_column("anomaly", pa.array(anomaly)).append_column("kept", pa.array(kept))

    return statistics.mapInArrow(block, statistics.withColumn("anomaly", F.lit(0.0)).withColumn("kept", F.lit(True)).schema)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the statistics that decide it."""
    statistics = persist_result(rule_statistics(read_table(spark, tables_dir, "documents")), "rule-statistics")
    judged = judge(statistics, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")
