"""Byte-level BPE: texts to token ids and back, with an index of where each pair of tokens occurs.

A task encodes every distinct word of a block once, and all new words of the block together. The
index lists the places of each mergeable pair; pairs are merged in the order of their ranks, at
all places at once, and only the lists of neighbouring pairs change.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm.packing import _byte_letters
from sparkmine.llm.words import mix, span_codes, text_blocks
from sparkmine.sources.tables import read_table

#: Distinct words whose tokens a task remembers; beyond that it starts afresh.
KNOWN_WORDS = 1_000_000
#: Bytes of text whose new words are merged together. A longer text is merged by itself.
TOGETHER_BYTES = 16 << 20

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 4
#: What follows an apostrophe and belongs to it as a word of its own.
CONTRACTIONS = [b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"]

_BYTE_CODE = mix(np.arange(256, dtype=np.uint64), 11)


def _word_codes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return span_codes(_BYTE_CODE[data], np.asarray(first, np.int64), np.asarray(last, np.int64))


class Spellings:
    """Token ids of words, found by the words' 64-bit codes; `fixed` words have one id each."""

    def __init__(self, fixed: dict[int, int] | None = None, limit: int = KNOWN_WORDS):
        self.fixed, self.limit = dict(sorted((fixed or {}).items())), limit
        self.forget()

    def forget(self) -> None:
        self.code = np.array(list(self.fixed), np.uint64)
        self.first, self.size = np.arange(len(self.fixed)), np.ones(len(self.fixed), np.int64)
        self.ids = np.array(list(self.fixed.values()), np.uint32)

    def make_room(self) -> None:
        """Forget all words if they are too many."""
        if len(self.code) > self.limit:
            self.forget()

    def missing(self, code: np.ndarray) -> np.ndarray:
        """Which of the codes have no ids yet."""
        if not len(self.code):
            return np.ones(len(code), bool)
        return self.code[np.minimum(np.searchsorted(self.code, code), len(self.code) - 1)] != code

    def add(self, code: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        before = np.searchsorted(self.code, code)
        self.first = np.insert(self.first, before, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, before, size)
        self.code = np.insert(self.code, before, code)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def of(self, code: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``code[word]``, and the number of ids before each word and in all."""
        place = np.searchsorted(self.code, code)
        first, size = self.first[place], self.size[place]
        ends = np.concatenate([[0], np.cumsum(size[word])])
        return self.ids[np.repeat(first[word] - ends[:-1], np.diff(ends)) + np.arange(ends[-1])], ends


def gather(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``first:first + size`` of `data`, one after the other."""
    before = np.cumsum(size) - size
    return data[np.repeat(first - before, size) + np.arange(size.sum())]


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Subclasses say where `words` start and how to `spell` new ones. ``size`` and ``first`` give
    each token's bytes in ``bytes``.
    """

    size: np.ndarray
    first: np.ndarray
    bytes: np.ndarray
    known: Spellings

    def tokens(self, spelt: dict[int, bytes]) -> None:
        """Set the bytes of all token ids."""
        self.n = max(spelt) + 1
        self.size = np.array([len(spelt.get(i, b"")) for i in range(self.n)])
        self.first = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(spelt.get(i, b"") for i in range(self.n)), np.uint8)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, bounds of each row's ids) of runs of texts; null texts are empty."""
        for at, end, _, _ in text_blocks(column, TOGETHER_BYTES):
            blocks = []
            for first_row, end_row, data, offsets in text_blocks(column.slice(at, end - at)):
                first = self.words(data, offsets)
                last = np.append(first[1:], len(data))[: len(first)]
                code, place, word = np.unique(_word_codes(data, first, last), return_index=True, return_inverse=True)
                blocks.append((at + first_row, at + end_row, code, word, np.searchsorted(first, offsets), data, first[place], last[place] - first[place]))
            self.learn([(code, data, first, size) for _, _, code, _, _, data, first, size in blocks])
            for first_row, end_row, code, word, bounds, _, _, _ in blocks:
                ids, ends = self.known.of(code, word)
                yield first_row, end_row, ids, ends[bounds]

    def learn(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Encode the words that are not known yet. They come as codes, bytes, and the words' first bytes and sizes."""
        self.known.make_room()
        new = [self.known.missing(code) for code, *_ in found]
        code, at = np.unique(np.concatenate([code[x] for (code, *_), x in zip(found, new)]), return_index=True)
        if not len(code):
            return
        size = np.concatenate([size[x] for (*_, size), x in zip(found, new)])
        data = np.concatenate([gather(data, first[x], size[x]) for (_, data, first, size), x in zip(found, new)])
        data, size = gather(data, (np.cumsum(size) - size)[at], size[at]), size[at]
        self.known.add(code, *self.spell(data, size))


class ByteBpe(WordEncoder):
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library.

    With `special`, the strings of special tokens in a text become those tokens, as that library
    does by default; otherwise they are ordinary text.
    """

    def __init__(self, tokenizer_json: str, special: bool = True):
        held = json.loads(tokenizer_json)
        vocab, merges = held["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in held["model"]["merges"]]
        added = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.special = {x.encode(): i for x, i in added.items()} if special else {}
        byte = {letter: b for b, letter in _byte_letters().items()}
        spelt = {i: bytes(byte[c] for c in x) for x, i in vocab.items()} | {i: x.encode() for x, i in added.items()}
        self.tokens(spelt)
        self.byte_id = np.array([vocab[letter] for _, letter in sorted(_byte_letters().items())], np.int64)
        # Merges by rank; self.n stands for the gap between words and has no pairs.
        self.parts = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, self.merged = np.array(self.parts).T
        made = np.full(self.n, -1)
        made[self.merged] = np.arange(len(merges))
        if (np.maximum(made[left], made[right]) >= np.arange(len(merges))).any():
            raise ValueError("a merge uses a token that a later merge makes")
        key = left * (self.n + 1) + right
        self.order = np.argsort(key)
        self.key = key[self.order]
        self.kind = np.zeros(0x110000, np.uint8)
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        codes = {string: _word_codes(np.frombuffer(string, np.uint8), [0], [len(string)])[0] for string in self.special}
        self.known = Spellings({int(codes[string]): i for string, i in self.special.items()})

    def kinds(self, points: np.ndarray) -> np.ndarray:
        """The kind of each character. The tokenizer's own splitter tells those not seen before."""
        for c in np.unique(points[self.kind[points] == 0]).tolist():
            joins = [k for k, x in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(self.splitter.pre_tokenize_str(x + chr(c))) == 1]
            self.kind[c] = joins[0] if joins else SPACE
        return self.kind[points]

    def words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Byte offsets at which words start, in a block of documents.

        Words are runs of letters, of digits or of other characters, each with one space before
        it, English contractions, and runs of white space but for the last character before a word.
        """
        if not len(data):
            return np.empty(0, np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        lead = data[at].astype(np.int64)
        for size, least, most, bits in ((2, 0xC0, 0xDF, 0x1F), (3, 0xE0, 0xEF, 0x0F), (4, 0xF0, 0xF7, 0x07)):
            wide = np.flatnonzero((data[at] >= least) & (data[at] <= most))
            lead[wide] = data[at[wide]] & bits
            for i in range(1, size):
                lead[wide] = lead[wide] << 6 | data[at[wide] + i] & 0x3F
        kind = self.kinds(lead)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        inside = []
        for string in self.special:
            flat, found = data.tobytes(), -1
            while (found := flat.find(string, found + 1)) >= 0:
                if not edge[found + 1 : found + len(string)].any():
                    edge[[found, found + len(string)]] = True
                    inside.append((found, found + len(string)))
        edge = np.append(edge[at], True)
        kind = np.append(kind, 0)
        start = edge.copy()
        start[1:] |= kind[1:] != kind[:-1]
        start[0] = True
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:])
        start[last] = True
        start[last[data[at[last]] == 0x20] + 1] = False
        mark = np.flatnonzero(start[:-1] & (data[at] == ord("'")) & (kind[1:] == LETTER) & ~edge[1:])
        for end in CONTRACTIONS:
            fits = mark[mark + len(end) < len(at)]
            for i, b in enumerate(end):
                fits = fits[(data[at[fits + 1 + i]] == b) & ~edge[fits + 1 + i]]
            start[fits + 1] = False
            start[fits + 1 + len(end)] = True
        found = at[start[:-1]]
        for a, b in inside:
            found = found[(found <= a) | (found >= b)]
        return found

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of tokens, -1 for pairs that never merge."""
        key = left * (self.n + 1) + right
        place = self.key[:-1].searchsorted(key)
        return np.where(self.key[place] == key, self.order[place], -1)

    def merge(self, token: np.ndarray) -> np.ndarray:
        """Merge the byte tokens of words. Each word follows a gap (`self.n`), and one ends the row."""
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        places: list[list[int]] = [[] for _ in self.merged]
        rank = self.ranks(token[:-1], token[1:])
        pairs = np.flatnonzero(rank >= 0)
        pairs = pairs[np.argsort(rank[pairs], kind="stable")]
        active, first = np.unique(rank[pairs], return_index=True)
        for r, part in zip(active.tolist(), np.split(pairs, first[1:])):
            places[r] = part.tolist()
        for r, (left, right, merged) in enumerate(self.parts):
            if not places[r]:
                continue
            at = np.array(places[r])
            places[r] = []
            gone = after[at]
            both = (token[at] == left) & (token[gone] == right)
            if left == right:  # of places that overlap, every second one
                at = np.sort(at[both])
                i = np.arange(len(at))
                alone = np.append(True, after[at[:-1]] != at[1:])[: len(at)]
                at = at[(i - np.maximum.accumulate(np.where(alone, i, 0))) % 2 == 0]
                gone = after[at]
            elif not both.all():
                at, gone = at[both], gone[both]
            following = after[gone]
            token[at], token[gone] = merged, -1
            after[at], before[following] = following, at
            previous = before[at]
            previous = previous[token[previous] != merged]  # else it is one of `at`
            near = np.concatenate([previous, at])
            rank = self.ranks(token[near], token[after[near]])
            new = rank >= 0
            for r, p in zip(rank[new].tolist(), near[new].tolist()):
                places[r].append(p)
        return token[token >= 0]

    def spell(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of tokens and token ids of words with the given bytes and sizes."""
        gap = np.cumsum(size + 1) - size - 1
        token = np.full(size.sum() + len(size) + 1, self.n)
        inner = np.ones(len(token), bool)
        inner[gap] = inner[-1] = False
        token[inner] = self.byte_id[data]
        ids = self.merge(token)
        return np.diff(np.flatnonzero(ids == self.n)) - 1, ids[ids != self.n]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of runs of ids that end at `ends`. Bytes that are no UTF-8 become U+FFFD."""
        size = self.size[ids]
        flat = gather(self.bytes, self.first[ids], size)
        offsets = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], ends])]
        try:
            flat.tobytes().decode()
            whole = not len(flat) or ((flat[np.minimum(offsets, len(flat) - 1)] & 0xC0) != 0x80)[offsets < len(flat)].all()
        except UnicodeDecodeError:
            whole = False
        if not whole:
            texts = [flat[a:b].tobytes().decode(errors="replace") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            return pa.array(texts, pa.large_string())
        return pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(flat))


def binary_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the runs of `values` between neighbouring bounds."""
    values = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)])


def _vocabulary(spark: SparkSession, tokenizer_path: str | None):
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, special: bool = True) -> DataFrame:
    """``doc_id, ids, n_tokens`` for every row of ``docs(doc_id, text)``, with whole texts.

    ``ids`` are little-endian unsigned 32-bit token ids, the same as the tokenizers library gives
    for this vocabulary without added, cut or padded tokens. Strings of special tokens become
    these tokens, or ordinary text if `special` is off. Null and empty texts have no ids. Repeated
    rows are encoded each; other columns are ignored. The vocabulary is a file in that library's
    JSON form, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR. It must be byte-level
    and neither normalise texts nor put a space before them.
    """
    held = _vocabulary(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(held.value, special)

        for batch in batches:
            for at, end, ids, bounds in bpe.encode(batch.column("text")):
                yield pa.record_batch([batch.column("doc_id").slice(at, end - at), binary_runs(ids.astype("<u4"), bounds).cast(pa.binary()),
                                       pa.array(np.diff(bounds))], ["doc_id", "ids", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, n_tokens long")


def decode_tokens(tokens: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """`tokens` with the column ``decoded``: the text of ``ids``, special tokens included.

    Undoes `encode_texts`. Where ids end inside a character, its bytes become U+FFFD; null ids
    have an empty text.
    """
    held = _vocabulary(tokens.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(held.value)
        for batch in batches:
            ids = batch.column("ids").cast(pa.large_binary()).fill_null(b"")
            bounds = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1] // 4 if len(ids) else np.zeros(1, np.int64)
            data = np.frombuffer(ids.buffers()[2] or b"", "<u4")
            at = 0
            while at < len(ids):  # about a million tokens at a time
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + (1 << 20), "right")) - 1)
                texts = bpe.decode(data[bounds[at] : bounds[end]], bounds[at + 1 : end + 1] - bounds[at])
                part = batch.slice(at, end - at)
                yield pa.record_batch([*part.columns, texts.cast(pa.string())], [*part.schema.names, "decoded"])
                at = end

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{fields}, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    tokens = decode_tokens(encode_texts(read_table(spark, tables_dir, "documents")))
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
