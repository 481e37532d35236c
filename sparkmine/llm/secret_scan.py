"""Credentials in documents: known shapes, and strings that compression finds new.

Passwords and keys are random, so they cost nearly all their bytes even when the compressor has
just seen the code around them. A candidate is a long string of key characters in a sensitive
context; its novelty is the number of compressed bytes it adds to its surroundings, with a
dictionary of common identifiers loaded first.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.words import in_batches
from sparkmine.sources.tables import read_table

#: Kinds of spans, in the order that breaks ties: three known shapes and what is only novel.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_HEX_BYTE = np.isin(np.arange(256), list(b"0123456789abcdef"))

#: Words that announce a credential, and how many bytes before it they may stand.
_CONTEXT_WORDS = (b"auth", b"bearer", b"credential", b"passphrase", b"private", b"pwd", b"signature", b"_key", b"-key", b"secret", b"token", b"password")
_CONTEXT = re.compile(b"|".join(_CONTEXT_WORDS), re.IGNORECASE)
REACH = 80
#: Strings long enough for a key, and the first line of a private key.
_RUN = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: A value given to a name that ends in a context word or goes on shortly after it.
_GIVEN = re.compile(rb"(?:" + b"|".join(_CONTEXT_WORDS) + rb""")[A-Za-z0-9_-]{0,40}["']?\s{0,8}[:=]\s{0,8}["']?([A-Za-z0-9+/_-]{8,}={0,2})""", re.IGNORECASE)
_KEY_BLOCK = re.compile(rb"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY[A-Z ]{0,40}-----\s*")

#: Common identifiers of program code and settings, which the compressor knows beforehand.
IDENTIFIERS = b" ".join(b"""
    access account address algorithm application argument array async attribute authorization await
    background base bearer boolean buffer button callback certificate channel character class client
    collection column component config configuration connection console constructor container content
    context controller cookie count create credential customer data database datetime default delete
    description development directory document element email enabled encoding endpoint environment error
    event example exception export expression extends false field filename filter float folder format
    function global group handler header hostname identifier implements import index information input
    instance integer interface internal iterator javascript json keyword language length library license
    listener localhost location logger manager message metadata method model module number object operator
    option order output package parameter password path pattern payload permission placeholder position
    postgres prefix primary private process production property protected protocol provider public python
    query queue random reference register repository request resource response result return schema script
    secret select sequence server service session settings signature source standard static status storage
    string struct summary support table target template timeout timestamp token transaction true type
    undefined update upload username utf-8 validate value variable version window
    ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789
""".split())


class Novelty:
    """Marginal compressed size of strings, given their surroundings and a dictionary."""

    def __init__(self, dictionary: bytes = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_checksum=False, write_content_size=False)

    def __call__(self, text: bytes, start: int, end: int, around: int = 120) -> float:
        """Compressed bytes that ``text[start:end]`` adds, for each of its own bytes."""
        before, after = text[max(0, start - around) : start], text[end : end + around]
        size = lambda x: len(self.compressor.compress(x))
        return (size(before + after + text[start:end]) - size(before + after)) / (end - start)


def _key_blocks(text: bytes, novelty: Novelty, threshold: float) -> list[tuple[int, int, int]]:
    """The bodies of private keys, each judged as one string with its line breaks."""
    spans, at = [], 0
    while (begin := _KEY_BLOCK.search(text, at)) and (at := text.find(b"-----END", begin.end())) >= 0:
        start, end = begin.end(), begin.end() + len(text[begin.end() : at].rstrip())
        if _RUN.search(text, start, end) and novelty(text, start, end) >= threshold:
            spans.append((start, 3, end))
    return spans


def _mixed(text: bytes) -> bool:
    """Whether a string mixes letters with digits, or changes to upper case every few letters.

    Plain words and CamelCase names are as new to the compressor as a random string, but don't."""
    if re.search(rb"[A-Za-z]", text) and re.search(rb"[0-9]", text):
        return True
    return 6 * len(re.findall(rb"[a-z][A-Z]", text)) >= len(text)


def _novel_strings(text: bytes, taken: list[tuple[int, int, int]], novelty: Novelty, threshold: float) -> list[tuple[int, int, int]]:
    """Every string in a sensitive context that passes the compression test and overlaps no span of `taken`.

    A string is in context shortly after a context word, on this line or the next ones, or where
    only a separator parts it from a string that passed. If a name and its value are one string,
    the part after a context word in it is judged too. Values given to a name with a context word
    may be short, of eight characters or more.
    """
    given = {m.span(1) for m in _GIVEN.finditer(text)}
    given = [(a, 3, b) for a, b in sorted(given) if b - a < 16 and _mixed(text[a:b]) and novelty(text, a, b) >= threshold]
    words, taken = [m.end() for m in _CONTEXT.finditer(text)], sorted(taken)
    spans, last, k = [], None, 0
    for run in _RUN.finditer(text):
        start, end = run.span()
        while k < len(taken) and taken[k][2] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        i, j = bisect_right(words, start), bisect_right(words, end - 16)
        near = i > 0 and start - words[i - 1] <= REACH
        follows = last is not None and start - last <= REACH and len(text[last:start].strip()) <= 2
        places = [start] if near or follows else []
        places += [words[i], words[j - 1]] if i < j else []
        for at in dict.fromkeys(places):
            if _mixed(text[at:end]) and novelty(text, at, end) >= threshold:
                spans.append((at, 3, end))
                last = end
                break
    taken = sorted([*taken, *spans])
    starts = [a for a, *_ in taken]
    free = lambda a, b: (i := bisect_right(starts, b - 1)) == 0 or taken[i - 1][2] <= a
    return spans + [x for x in given if free(x[0], x[2])]


def spans_of(text: bytes, novelty: Novelty, threshold: float) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in bytes, sorted."""
    low = text.lower()
    spans = []
    if any(w in low for w in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(w in low for w in _CONTEXT_WORDS):
        spans += _key_blocks(text, novelty, threshold)
        spans += _novel_strings(text, spans, novelty, threshold)
    return sorted(spans)


def _may_hold(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Documents that can hold any span: by a word or letters that every kind needs."""
    run = np.concatenate([[0], np.cumsum(_HEX_BYTE[data])])
    hexes = np.flatnonzero(run[24:] - run[:-24] == 24) if len(run) > 24 else np.empty(0, np.int64)
    maybe = np.zeros(len(offsets) - 1, bool)
    maybe[np.searchsorted(offsets, hexes, "right") - 1] = True
    flat = data.tobytes()
    low = flat.lower()
    for word, where in [(b"AKIA", flat), *((w, low) for w in {*_ASSIGN_WORDS, *_CONTEXT_WORDS})]:
        at = where.find(word)
        while at >= 0:
            i = int(np.searchsorted(offsets, at, "right")) - 1
            maybe[i] = True
            at = where.find(word, int(offsets[i + 1]))  # on in the next document
    return maybe


def _scan(data, offsets, threshold: float) -> dict[int, list[tuple[int, int, int]]]:
    flat, novelty = data.tobytes(), Novelty()
    return {int(i): x for i in np.flatnonzero(_may_hold(data, offsets)) if (x := spans_of(flat[offsets[i] : offsets[i + 1]], novelty, threshold))}


def find_secrets(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs(doc_id, text)``.

    ``spans`` are structs ``kind, start, end`` in code points (end exclusive), by start and then
    in the order of `KINDS`. Known shapes are assignments of six or more characters to a
    password, secret, token or API key, access keys, and 24 or more hexadecimal digits; a
    ``novel`` span is the body of a private key, or a string in a sensitive context that mixes
    letters with digits or changes its case often, overlaps none of the others, and adds at least
    `threshold` compressed bytes for each byte. Null and empty texts have no spans; repeated rows
    each keep a row; other columns are ignored.
    """

    def block(rows: pa.RecordBatch, data, offsets):
        found = _scan(data, offsets, threshold)
        out = []
        for i in range(rows.num_rows):
            spans = found.get(i, ())
            if spans:  # code points before each byte, counted once for the text
                points = np.concatenate([[0], np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)])
            out.append([{"kind": KINDS[k], "start": int(points[a]), "end": int(points[b])} for a, k, b in spans])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.record_batch([rows.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(in_batches(block), f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def redact_secrets(docs: DataFrame, threshold: float = 0.6, mask: str = "[secret]") -> DataFrame:
    """The rows of `docs`, all columns kept, with each found span of ``text`` replaced by `mask`."""

    def block(rows: pa.RecordBatch, data, offsets):
        found = _scan(data, offsets, threshold)
        if not found:
            return rows
        texts = rows.column("text").to_pylist()
        for i, spans in found.items():
            text, at, out = texts[i].encode(), 0, []
            for start, _, end in spans:
                if start >= at:
                    out += [text[at:start], mask.encode()]
                at = max(at, end)
            texts[i] = b"".join([*out, text[at:]]).decode()
        k = rows.schema.get_field_index("text")
        return rows.set_column(k, rows.schema.field(k), pa.array(texts, rows.schema.field(k).type))

    return docs.mapInArrow(in_batches(block), docs.schema)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts of the known shapes."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    place = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda x: x["kind"] != KINDS[3])
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]], F.sha2(F.array_join(F.transform(known, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))
