"""Alignment of two tokenizers' tokens over the same texts.

Each token is matched with the token of the other side that covers its start (an as-of join of
the starts, document by document, in both directions). Together these matches are all overlaps,
and where a token starts exactly with its covering token, a group of tokens begins that spells
the same bytes on both sides. Tokens that share a group are linked.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkmine.llm.byte_bpe import ByteBpe, Spellings, WordEncoder, gather
from sparkmine.plans.io import persist_result
from sparkmine.sources.tables import read_table

#: Distinct id pairs of single documents that a task gathers, at least, before it writes them.
CHUNK_PAIRS = 1 << 20


class PieceEncoder(WordEncoder):
    """A sentencepiece vocabulary whose pieces hold spaces only in front, so words are independent.

    Texts come with the space that sentencepiece puts before them. A word that its pieces don't
    spell has no tokens.
    """

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("▁" in x.lstrip("▁") for x in pieces):
            raise ValueError("a piece holds a space after other characters")
        self.tokens({i: bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else b"" if self.model.is_control(i) else x.replace("▁", " ").encode()
                     for i, x in enumerate(pieces)})
        self.space = self.model.piece_to_id("▁")
        self.known = Spellings()

    def words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets at which words start: the first of the spaces before them."""
        space = data == 0x20
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(start)

    def spell(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flat, last = data.tobytes(), np.cumsum(size)
        words = [flat[a + 1 : b].decode() for a, b in zip((last - size).tolist(), last.tolist())]
        ids = [x or [self.space] for x in self.model.encode(words, num_threads=1)]
        count = np.array([len(x) for x in ids])
        found = np.array([i for x in ids for i in x])
        spelt = np.add.reduceat(self.size[found], np.cumsum(count) - count) == size
        alike = found[np.repeat(spelt, count)]
        wrong = gather(self.bytes, self.first[alike], self.size[alike]) != gather(data, (last - size)[spelt], size[spelt])
        if wrong.any():
            spelt[np.flatnonzero(spelt)[np.searchsorted(np.cumsum(size[spelt]), np.flatnonzero(wrong), "right")]] = False
        return np.where(spelt, count, 0), found[np.repeat(spelt, count)]


@dataclass
class Aligned:
    """Tokens of a run of documents on sides a and b: ids, documents and group numbers.

    ``over`` holds the overlapping tokens' indices, as pairs (a, b). Group numbers rise through
    the whole run, and tokens are in text order.
    """

    a: np.ndarray
    b: np.ndarray
    doc_a: np.ndarray
    doc_b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    over: np.ndarray | None = None


def cover(of: pd.DataFrame, by: pd.DataFrame) -> pd.DataFrame:
    """For each token in `of`, the token in `by` of the same document that covers its start."""
    return pd.merge_asof(of, by.assign(other=by["start"], at=np.arange(len(by))), on="start", by="doc")


def align(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, doc_a: np.ndarray, doc_b: np.ndarray, overlaps: bool = False) -> Aligned:
    """Align two token sequences that spell the same bytes in each document."""
    left = pd.DataFrame({"start": np.cumsum(size_a) - size_a, "doc": doc_a})
    right = pd.DataFrame({"start": np.cumsum(size_b) - size_b, "doc": doc_b})
    over_a, over_b = cover(left, right), cover(right, left)
    group = [np.cumsum((x["start"] == x["other"]).to_numpy()) - 1 for x in (over_a, over_b)]
    over = None
    if overlaps:
        both = [np.column_stack([np.arange(len(a)), over_a["at"]]), np.column_stack([over_b["at"], np.arange(len(b))])]
        over = np.unique(np.concatenate(both), axis=0)
    return Aligned(a, b, doc_a, doc_b, *group, over)


class Aligner:
    """Both tokenizers, and the alignment of Arrow columns of texts."""

    def __init__(self, tokenizer_json: str, model: bytes):
        self.sides = ByteBpe(tokenizer_json, special=False), PieceEncoder(model)
        self.pairs = self.sides[0].n * self.sides[1].n
        # Decimal ids with the character that follows them inside a side and after it.
        self.texts = [[np.array([f"{i}{end}" for i in range(side.n)], object) for end in ends] for side, ends in zip(self.sides, (",|", ",;"))]

    def runs(self, column: pa.Array, overlaps: bool = False) -> Iterator[tuple[int, int, Aligned]]:
        """(first row, end row, alignment) of runs of texts."""
        column = column.cast(pa.large_string())
        size = pc.fill_null(pc.binary_length(column), 0)
        spaced = pc.if_else(pc.greater(size, 0), pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string())), None)
        for (at, end, *one), (_, _, *two) in zip(*(side.encode(spaced) for side in self.sides)):
            doc = [np.repeat(np.arange(end - at), np.diff(bounds)) for _, bounds in (one, two)]
            sizes = [side.size[ids] for side, (ids, _) in zip(self.sides, (one, two))]
            total = [np.bincount(d, weights=s, minlength=end - at) for d, s in zip(doc, sizes)]
            same = total[0] == total[1]
            keep = [same[d] for d in doc] if not same.all() else [slice(None)] * 2
            yield at, end, align(*(x[0][k] for x, k in zip((one, two), keep)), *(s[k] for s, k in zip(sizes, keep)), *(d[k] for d, k in zip(doc, keep)), overlaps)

    def spelt(self, run: Aligned, n_docs: int) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2``."""
        last = [np.append(g[1:] != g[:-1], True) if len(g) else np.empty(0, bool) for g in (run.group_a, run.group_b)]
        # In a group, side a comes first.
        before_b = np.searchsorted(run.group_a, run.group_b, "right")
        place_b = np.arange(len(run.b)) + before_b
        place_a = np.arange(len(run.a)) + np.searchsorted(run.group_b, run.group_a)
        out = np.empty(len(run.a) + len(run.b), object)
        for place, ids, end, (inner, outer) in ((place_a, run.a, last[0], self.texts[0]), (place_b, run.b, last[1], self.texts[1])):
            out[place] = np.where(end, outer[ids], inner[ids])
        count = np.bincount(run.doc_a, minlength=n_docs) + np.bincount(run.doc_b, minlength=n_docs)
        ends = np.cumsum(count)
        flat = out.tolist()
        return ["".join(flat[a:b])[:-1] for a, b in zip((ends - count).tolist(), ends.tolist())]


def links(run: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the linked tokens of both sides: all pairs inside each group."""
    size_b = np.bincount(run.group_b)
    first_b = np.cumsum(size_b) - size_b
    times = size_b[run.group_a]
    left = np.repeat(np.arange(len(run.a)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times - first_b[run.group_a], times)
    return left, right


def _aligner(spark: SparkSession, tokenizer_path: str | None, piece_path: str | None) -> Callable[[], Aligner]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(tokenizer_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(piece_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        held = spark.sparkContext.broadcast((a.read(), b.read()))
    return lambda: Aligner(*held.value)


def align_texts(docs: DataFrame, tokenizer_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_groups, b_groups, overlaps`` for every row of ``docs(doc_id, text)``.

    Side a is a byte-level vocabulary of the tokenizers library, by default ``byte_bpe_50k.json``
    in the folder TOKENIZER_DIR, and side b a sentencepiece model, ``piece_bpe_32k.model``. Both
    encode a space and the whole text, special tokens' strings as ordinary text. Groups are
    numbered from 0 in each document and spell the same bytes on both sides. ``overlaps`` lists
    the places (a, b) of tokens that share a byte. Null and empty texts have no tokens, nor have
    texts that one side can't spell exactly. Repeated rows are aligned each.
    """
    make = _aligner(docs.sparkSession, tokenizer_path, piece_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        for batch in batches:
            for at, end, found in aligner.runs(batch.column("text"), overlaps=True):
                bounds = [np.searchsorted(doc, np.arange(end - at + 1)) for doc in (found.doc_a, found.doc_b)]
                lists = [(found.a, bounds[0]), (found.b, bounds[1])]
                for group, ends in ((found.group_a, bounds[0]), (found.group_b, bounds[1])):
                    first = np.append(group, 0)[ends[:-1]]
                    lists.append((group - np.repeat(first, np.diff(ends)), ends))
                columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x, ends in lists]
                a, b = found.over.T
                doc = found.doc_a[a]
                pairs = pa.StructArray.from_arrays([pa.array(x - ends[doc], pa.int32()) for x, ends in ((a, bounds[0]), (b, bounds[1]))], ["a", "b"])
                columns.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(end - at + 1)), pa.int32()), pairs))
                yield pa.record_batch([batch.column("doc_id").slice(at, end - at), *columns], ["doc_id", "a_ids", "b_ids", "a_groups", "b_groups", "overlaps"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ints = ", ".join(f"{x} array<int>" for x in ("a_ids", "b_ids", "a_groups", "b_groups"))
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ints}, overlaps array<struct<a int, b int>>")


def link_counts(docs: DataFrame, tokenizer_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How usual each document's links are: one row for every row of ``docs(doc_id, text)``.

    Aligns as `align_texts` does. An id pair counts once for each document that links it. Gives
    ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (links whose pair counts as much as any of
    its a id), ``count_sum`` (over all links) and ``groups_sha256``, the digest of the groups'
    decimal ids (``a1,a2|b1;a3|b2``), empty without tokens.

    Documents travel in chunks of many: a chunk writes each id pair once, gets its count back and
    then scores its documents.
    """
    make = _aligner(docs.sparkSession, tokenizer_path, piece_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = [("doc_id", kind), ("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"), ("groups_sha256", "string"), ("n_pairs", "long")]

    def gather_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = make()
        rows, pairs, times = [], [], []

        def chunk() -> pa.RecordBatch:
            docs = pa.Table.from_batches(rows).combine_chunks()
            pair, place = np.unique(np.concatenate(pairs), return_inverse=True)
            held = [pa.array([docs.column(c).to_pylist()], pa.list_(docs.schema.field(c).type)) for c in docs.column_names]
            held += [pa.array([x.astype("<u4").tobytes()], pa.binary()) for x in (place, np.concatenate(times))]
            held += [pa.array([x], pa.list_(pa.int64())) for x in (pair, np.bincount(place, minlength=len(pair)))]
            rows.clear(), pairs.clear(), times.clear()
            return pa.record_batch([pa.array([uuid.uuid4().hex]), *held], ["chunk", *docs.column_names, "place", "times", "pair", "in_docs"])

        for batch in batches:
            for at, end, found in aligner.runs(batch.column("text")):
                n = end - at
                digests = [sha256(x.encode()).hexdigest() if x else "" for x in aligner.spelt(found, n)]
                left, right = links(found)
                doc = found.doc_a[left].astype(np.int64)
                pair = found.a[left].astype(np.int64) * aligner.sides[1].n + found.b[right]
                key, count = np.unique(doc * aligner.pairs + pair, return_counts=True)
                groups = np.bincount(found.doc_a[np.append(True, np.diff(found.group_a) > 0)[: len(found.a)]], minlength=n)
                sizes = [np.bincount(found.doc_a, minlength=n), np.bincount(found.doc_b, minlength=n), groups, np.bincount(doc, minlength=n)]
                in_doc = np.bincount(key // aligner.pairs, minlength=n)
                rows.append(pa.record_batch([batch.column("doc_id").slice(at, n), *map(pa.array, sizes), pa.array(digests, pa.string()), pa.array(in_doc)], [c for c, _ in columns]))
                pairs.append(key % aligner.pairs)
                times.append(count)
                if sum(map(len, pairs)) >= CHUNK_PAIRS:
                    yield chunk()
        if rows:
            yield chunk()

    lists = ", ".join(f"{c} array<{t}>" for c, t in columns)
    chunks = persist_result(docs.select("doc_id", "text").mapInArrow(gather_chunks, f"chunk string, {lists}, place binary, times binary, pair array<long>, in_docs array<long>"), "aligned-chunks")
    found = chunks.select("chunk", F.inline(F.arrays_zip("pair", "in_docs")))
    n_b = make().sides[1].n
    counts = found.groupBy("pair").agg(F.sum("in_docs").alias("n")).withColumn("a", F.expr(f"pair div {n_b}"))
    # An id has no more partners than the other vocabulary has entries.
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a"))).drop("a")
    answers = found.select(F.col("chunk").alias("to_chunk"), "pair").join(counts, "pair")

    def score(key, held: pa.Table, answer: pa.Table) -> pa.Table:
        order = np.argsort(answer.column("pair").to_numpy())
        n, best = (answer.column(c).to_numpy()[order] for c in ("n", "best"))
        place, times = (np.frombuffer(held.column(c)[0].as_py(), "<u4").astype(np.int64) for c in ("place", "times"))
        docs = {c: held.column(c).combine_chunks().flatten() for c, _ in columns}
        doc = np.repeat(np.arange(len(docs["doc_id"])), docs["n_pairs"].to_numpy())
        sums = [np.zeros(len(docs["doc_id"]), np.int64) for _ in range(2)]
        for total, value in zip(sums, (times * best[place], times * n[place]) if len(place) else ()):
            np.add.at(total, doc, value)
        return pa.table([*(docs[c] for c, _ in columns[:-1]), *map(pa.array, sums)], [*(c for c, _ in columns[:-1]), "n_best", "count_sum"])

    schema = ", ".join(f"{c} {t}" for c, t in columns[:-1]) + ", n_best long, count_sum long"
    return chunks.groupBy("chunk").cogroup(answers.groupBy("to_chunk")).applyInArrow(score, schema)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers' tokens line up in every document, and how usual their links are."""
    found = link_counts(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
