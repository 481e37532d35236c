"""Training sequences without padding: each document is cut into pieces of power-of-two length.

A document of n tokens becomes pieces of the longest sequence length and one piece for each bit
of the rest. Each piece is a sequence by itself, so no sequence holds tokens of two documents,
and sequences of one ``bucket`` have equal lengths and stack into batches as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm.words import in_batches, split
from sparkmine.sources.tables import read_table

END_ID = 1
#: Distinct words whose tokens a task remembers.
KNOWN_WORDS = 400_000


def _byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokens:
    """Token ids of texts, found once for each distinct word of a block.

    For vocabularies that drop white space and lower-case their input, a text's tokens are those
    of its words, one after the other. Words of Latin letters go straight to the model; all
    others take the tokenizer's full path.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.endings: dict[str, list[int]] = {}
        self.forget()

    def forget(self) -> None:
        self.code, self.first, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def word(self, word: str) -> list[int]:
        stem = word.rstrip(".,!?;:")
        if not stem.isalpha() or max(stem) > "\xff":
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = [t.id for t in self.model.tokenize(stem.lower().encode().decode("latin-1").translate(self.letters))]
        if len(stem) < len(word):
            ending = word[len(stem) :]
            if ending not in self.endings:
                self.endings[ending] = self.tokenizer.encode(ending, add_special_tokens=False).ids
            ids += self.endings[ending]
        return ids

    def block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents of a block, and where each document ends."""
        words = split(data, offsets)
        code, at, word = np.unique(words.code, return_index=True, return_inverse=True)
        if len(self.code) > KNOWN_WORDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.code, code), max(0, len(self.code) - 1))
        new = self.code[place] != code if len(self.code) else np.ones(len(code), bool)
        if new.any():
            flat = data.tobytes()
            found = [self.word(flat[a:b].decode()) for a, b in zip(words.first[at[new]].tolist(), words.last[at[new]].tolist())]
            size = np.array([len(x) for x in found])
            before = np.searchsorted(self.code, code[new])
            self.first = np.insert(self.first, before, len(self.ids) + np.cumsum(size) - size)
            self.size = np.insert(self.size, before, size)
            self.code = np.insert(self.code, before, code[new])
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])
        place = np.searchsorted(self.code, code)[word]
        size = self.size[place]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[place] - (ends - size), size) + np.arange(size.sum())]
        return ids, np.concatenate([[0], ends])[words.bounds[1:]]


def pack(docs: DataFrame, tokenizer_path: str | None = None, longest: int = 2048) -> DataFrame:
    """``doc_id, start, doc_tokens, ids, bucket, sequence_id, offset``: a row for each piece.

    Takes ``docs(doc_id, text)``. A document's tokens are those of its whole text and then
    `END_ID`, so null and empty texts are one token long. ``ids`` are little-endian unsigned
    32-bit ids, ``start`` counts the document's tokens before them, and ``2 ** bucket`` is their
    number, at most `longest` (a power of two). Each piece is the sequence ``sequence_id``, at
    offset 0. Repeated rows are packed each; other columns are ignored. The tokenizer must lower
    the case and drop white space, as ``word_bpe_49k.json`` in the folder TOKENIZER_DIR does,
    which is the default.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        held = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(held.value)

        def block(rows, data, offsets):
            ids, ends = tokens.block(data, offsets)
            ids, length = np.insert(ids, ends, END_ID), np.diff(ends, prepend=0) + 1
            row, start, size = cut(length, longest)
            at = (np.cumsum(length) - length)[row] + start
            flat = ids.astype("<u4").tobytes()
            return pa.record_batch([
                rows.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length[row]),
                pa.array([flat[4 * a : 4 * (a + n)] for a, n in zip(at.tolist(), size.tolist())], pa.binary()),
                pa.array(np.bitwise_count(size - 1).astype(np.int32))], ["doc_id", "start", "doc_tokens", "ids", "bucket"])

        yield from in_batches(block)(batches)

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, doc_tokens long, ids binary, bucket int")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def cut(length: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and size of the pieces of documents with the given numbers of tokens."""
    full, rest = length // longest, length % longest
    bits = longest >> np.arange(1, longest.bit_length())
    row, bit = np.nonzero(rest[:, None] & bits[None, :])
    row, size = np.concatenate([np.repeat(np.arange(len(length)), full), row]), np.concatenate([np.full(full.sum(), longest), bits[bit]])
    order = np.argsort(row, kind="stable")
    row, size = row[order], size[order]
    start = np.cumsum(size) - size
    return row, start - (np.cumsum(length) - length)[row], size


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2,048 tokens, with a checksum of each piece."""
    pieces = pack(read_table(spark, tables_dir, "documents"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")
